"""Ranked lexical search with Block-Max MaxScore over an inverted index.

The index is cut into shards of bounded text size. For each term of a shard it holds a compressed list
of documents and counts, in blocks, and for each block the highest count and the least document length,
which together bound any score in it. A query knows the score that its k-th result must beat. Lists
whose bounds add up to less are not essential: no document needs to be looked for there. A candidate
from the essential lists is given up once its score so far and the bounds of its blocks in the other
lists can't reach that score; only blocks that still matter are decompressed. Each task carries the best
results of a query from shard to shard, and the tasks' results are merged at the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelforge.llm.common import read_table, stored

#: Bytes of text in a shard (a longer document has its own), and documents in a block.
SHARD_BYTES, BLOCK = 16 << 20, 128
#: (query, term) pairs that are sent to the tasks at once.
PAIRS = 100_000
INDEX = ("shard long, term string, docs int, ids array<long>, lengths array<int>, "
         "ends array<int>, counts array<int>, least array<int>, bytes array<int>, data binary")
#: Terms are runs of ASCII letters, digits and all characters beyond ASCII; A-Z count as a-z, the rest separates.
_LETTERS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Row and code of every term in the texts, in order, and the terms by code. A null text has none."""
    kind = pa.large_string()
    texts = texts.cast(kind).fill_null("")
    valid, offsets, data = texts.buffers()
    plain = pa.Array.from_buffers(kind, len(texts), [valid, offsets, pa.py_buffer((data.to_pybytes() if data else b"").translate(_LETTERS))], offset=texts.offset)
    words = pc.ascii_split_whitespace(plain)
    rows = np.repeat(np.arange(len(texts)), pc.list_value_length(words).to_numpy())
    coded = words.flatten().dictionary_encode()
    codes, terms = coded.indices.to_numpy(), coded.dictionary
    real = codes != (terms.index("").as_py() if len(terms) else -1)
    return rows[real], codes[real], terms


def _pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers in bytes of seven bits, the last byte of each below 128; and the bytes that each takes."""
    sizes = 1 + sum((values >= 1 << s).astype(np.int64) for s in (7, 14, 21, 28))
    at, out = np.cumsum(sizes) - sizes, np.zeros(sizes.sum(), np.uint8)
    for j in range(int(sizes.max(initial=0))):
        here = sizes > j
        out[at[here] + j] = (values[here] >> 7 * j & 127) | np.where(sizes[here] > j + 1, 128, 0)
    return out, sizes


def _unpack(data: np.ndarray) -> np.ndarray:
    last = data < 128
    starts = np.flatnonzero(np.concatenate([[True], last[:-1]]))
    place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    return np.add.reduceat((data & 127).astype(np.int64) << 7 * place, starts)


def _lists(offsets: np.ndarray, values: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, kind))


def _shard(number: int, ids: pa.Array, texts: pa.Array) -> Iterator[pa.RecordBatch]:
    """The index rows of one shard: its documents first (without a term), then a row for each term."""
    rows, codes, terms = tokens(texts)
    n = len(texts)
    lengths = np.bincount(rows, minlength=n)
    pairs, tf = np.unique(codes.astype(np.int64) * n + rows, return_counts=True)
    code, doc = pairs // n, pairs % n
    lists = np.flatnonzero(np.diff(code, prepend=-1))  # where each term's list begins
    sizes = np.diff(np.append(lists, len(pairs)))
    place = np.arange(len(pairs)) - np.repeat(lists, sizes)
    gap = np.diff(doc, prepend=0)
    gap[lists] = doc[lists]
    data, width = _pack(np.stack([gap, tf], axis=1).ravel())
    blocks = np.flatnonzero(place % BLOCK == 0)
    ends = np.append(blocks[1:], len(pairs)) - 1
    width = np.add.reduceat(width.reshape(-1, 2).sum(axis=1), blocks) if len(blocks) else blocks
    per_list = np.append(0, np.cumsum(-(-sizes // BLOCK)))
    cuts = np.append(0, np.cumsum(width))[per_list]
    at_least = lambda f, x: f.reduceat(x, blocks) if len(blocks) else blocks
    schema = pa.schema([("shard", pa.int64()), ("term", pa.string()), ("docs", pa.int32()), ("ids", pa.list_(pa.int64())), *[
        (c, pa.list_(pa.int32())) for c in ("lengths", "ends", "counts", "least", "bytes")], ("data", pa.binary())])
    head = {"shard": [number], "docs": [int((lengths > 0).sum())], "ids": [ids], "lengths": [lengths.astype(np.int32)]}
    yield pa.RecordBatch.from_arrays([pa.array(head.get(f.name, [None]), f.type) for f in schema], schema=schema)
    k = len(lists)
    body = {"shard": pa.array(np.full(k, number)), "term": terms.take(pa.array(code[lists])).cast(pa.string()), "docs": pa.array(sizes, pa.int32()),
            "ends": _lists(per_list, doc[ends], pa.int32()), "counts": _lists(per_list, at_least(np.maximum, tf), pa.int32()),
            "least": _lists(per_list, at_least(np.minimum, lengths[doc]), pa.int32()), "bytes": _lists(per_list, width, pa.int32()),
            "data": pa.Array.from_buffers(pa.binary(), k, [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(data)])}
    yield pa.RecordBatch.from_arrays([body.get(f.name, pa.nulls(k, f.type)) for f in schema], schema=schema)


def _index_rows(batches: Iterator[pa.RecordBatch], shard_bytes: int) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy().astype(np.int64))
        edges = np.flatnonzero(np.diff(size // shard_bytes, prepend=0)).tolist()
        for a, b in zip([0, *edges], [*edges, len(size)]):
            if b > a:
                yield from _shard(number, batch["id"][a:b], batch["text"][a:b])
                number += 1


def lexical_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Build the index of all terms of whole texts, written once under the shared folder.

    A row without a text counts as one without terms. Rows without an id count in the statistics but are
    never results. Repeated rows are documents of their own.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return stored(rows.mapInArrow(lambda batches: _index_rows(batches, shard_bytes), INDEX), "lexical-index")


class _Shard:
    """One shard's documents and the lists of asked terms; blocks are decompressed once, when first needed."""

    def __init__(self, head: dict, documents: int, words: int):
        self.ids = np.array([-1 if i is None else i for i in head["ids"]], np.int64)
        self.known = np.array([i is not None for i in head["ids"]], bool)
        self.length = 50 + 50 * documents * np.array(head["lengths"], np.int64) // max(1, words)
        self.documents, self.words, self.lists, self.open = documents, words, {}, {}

    def add(self, row: dict) -> None:
        tf, least = (np.array(row[c], np.int64) for c in ("counts", "least"))
        bounds = self.share(tf, 50 + 50 * self.documents * least // max(1, self.words))
        self.lists[row["term"]] = np.array(row["ends"], np.int64), bounds, np.append(0, np.cumsum(row["bytes"])), row["data"]

    @staticmethod
    def share(tf: np.ndarray, length: np.ndarray) -> np.ndarray:
        """What a term's weight is multiplied with; grows with the count and falls with the length."""
        return 1_000_000_000 * tf // (1000 * tf + 20 * length)

    def block(self, term: str, b: int) -> tuple[np.ndarray, np.ndarray]:
        if (term, b) not in self.open:
            ends, _, cuts, data = self.lists[term]
            gap, tf = _unpack(np.frombuffer(data, np.uint8)[cuts[b]:cuts[b + 1]]).reshape(-1, 2).T
            doc = np.cumsum(gap) + (ends[b - 1] if b else 0)
            self.open[term, b] = doc, self.share(tf, self.length[doc])
        return self.open[term, b]

    def search(self, terms: dict[str, int], floor: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of documents that may be among the k best and score at least `floor`."""
        lists = sorted((w * int(self.lists[t][1].max()), t, w) for t, w in terms.items() if t in self.lists and w > 0)
        below = np.cumsum([0] + [b for b, _, _ in lists])  # the most that the first i lists can add
        split = int(np.searchsorted(below[1:], floor, side="left"))
        score = np.zeros(len(self.ids), np.int64)
        for _, t, w in lists[split:]:
            for b in range(len(self.lists[t][0])):
                doc, share = self.block(t, b)
                score[doc] += w * share
        found = np.flatnonzero((score > 0) & self.known)
        for i in range(split - 1, -1, -1):
            if len(found) >= k:
                floor = max(floor, int(np.partition(score[found], len(found) - k)[len(found) - k]))
            _, t, w = lists[i]
            ends, bounds, _, _ = self.lists[t]
            at = np.searchsorted(ends, found)
            most = w * np.append(bounds, 0)[at]
            hope = score[found] + most + below[i] >= floor
            found, at = found[hope], at[hope]
            for b in np.unique(at[at < len(ends)]).tolist():
                doc, share = self.block(t, b)
                score[doc] += w * share
        found = found[score[found] >= floor]
        return self.ids[found], score[found]


class _Search:
    """Queries of one block, asked of the shards that a task reads one after another."""

    def __init__(self, queries: list[dict[str, int]], documents: int, words: int, k: int):
        self.queries, self.documents, self.words, self.k = queries, documents, words, k

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(self.queries)
        shard = None
        for row in (r for batch in batches for r in batch.to_pylist()):
            if row["term"] is None:
                self.ask(shard, best)
                shard = _Shard(row, self.documents, self.words)
            else:
                shard.add(row)
        self.ask(shard, best)
        yield pa.RecordBatch.from_pydict({"query": np.repeat(np.arange(len(best)), [len(i) for i, _ in best]),
                                          "id": np.concatenate([i for i, _ in best]), "score": np.concatenate([s for _, s in best])})

    def ask(self, shard: _Shard | None, best: list) -> None:
        for q, terms in enumerate(self.queries if shard else []):
            ids, scores = best[q]
            more = shard.search(terms, int(scores[-1]) if len(ids) == self.k else 1, self.k)
            ids, scores = np.concatenate([ids, more[0]]), np.concatenate([scores, more[1]])
            top = np.lexsort((ids, -scores))[:self.k]
            best[q] = ids[top], scores[top]


def query_terms(queries: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """item, term: each query's terms, once each. Rows that repeat an id ask together."""
    def split(batches):
        for batch in batches:
            rows, codes, terms = tokens(batch["text"])
            yield pa.RecordBatch.from_pydict({"item": batch["item"].take(pa.array(rows)), "term": terms.take(pa.array(codes)).cast(pa.string())})
    rows = queries.select(F.col(id_col).cast("long").alias("item"), F.col(text_col).alias("text"))
    return rows.mapInArrow(split, "item long, term string").distinct()


def search(index: DataFrame, queries: DataFrame, k: int = 50, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """item, rank, id, score: the k best documents of each query with a score above 0, ties to smaller ids.

    Queries go to the tasks in blocks of bounded size. One without terms, or whose terms no document has, has no result.
    """
    spark = index.sparkSession
    asked = stored(query_terms(queries, id_col, text_col), "query-terms")
    documents, words = index.where("term IS NULL").agg(F.coalesce(F.sum("docs"), F.lit(0)), F.coalesce(
        F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)), F.lit(0))).first()
    held = index.join(asked.select("term").distinct(), "term").groupBy("term").agg(F.sum("docs").alias("df"))
    pairs = stored(asked.join(held, "term"), "query-weights")
    blocks = -(-pairs.count() // PAIRS)
    out = spark.createDataFrame([], "item long, rank int, id long, score long")
    for part in range(blocks):
        here = pairs.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == part)
        queries = {}
        for r in here.collect():
            queries.setdefault(r.item, {})[r.term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * r.df + 1)))
        if not queries:
            continue
        lists = index.join(here.select("term").distinct(), "term", "left_semi").select(*index.columns).union(index.where("term IS NULL"))
        tops = lists.repartition("shard").sortWithinPartitions("shard", F.asc_nulls_first("term")) \
            .mapInArrow(_Search(list(queries.values()), documents, words, k), "query long, id long, score long")
        names = spark.createDataFrame([(i, q) for i, q in enumerate(queries)], "query long, item long")
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc("id"))
        ranked = tops.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        out = out.union(ranked.join(F.broadcast(names), "query").select("item", "rank", "id", "score"))
    return out


def run_lexical_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that rank highest for each benchmark item."""
    found = search(lexical_index(read_table(spark, folder, "documents")), read_table(spark, folder, "benchmark"))
    return found.select(F.col("item").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
