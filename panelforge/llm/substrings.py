"""Remove repeated byte strings from a corpus, exactly, with suffix arrays of matching shards.

A string of `length` bytes that repeats must meet its copy in one task. Every such string has an
anchor: the gram in it with the smallest hash. Equal strings have equal anchors, so all strings
around equal anchors go to one shard, where a suffix array sorts them and common prefixes tell which
are equal. A first pass ships only hashes of anchors and finds those that several documents hold;
no other text is moved. Texts travel in packs of several documents, compressed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.common import read_table, stored
from panelforge.llm.suffixes import _words, common_prefixes, suffix_array

#: Bytes of an anchor, and bytes of text in a pack and (before filtering) behind a shard.
GRAM, PACK = 16, 4 << 20
_PLACE = np.uint64((1 << 31) - 1)


def _pressed(x: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=3).compress(np.ascontiguousarray(x).tobytes())


def _opened(x: bytes, kind: type | str) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(x), kind)


def anchored_strings(text: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of start positions whose strings of `length` bytes share an anchor.

    `ends` are the ends of the documents in `text`; no string crosses one. Returns each run's
    first start, number of starts and anchor hash.
    """
    none = np.empty(0, np.int64)
    if len(text) < length:
        return none, none, none.astype(np.uint64)
    words = _words(text)
    gram = (words[:-8] ^ (words[8:] * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xC2B2AE3D27D4EB4F)
    gram ^= gram >> np.uint64(29)
    gram = (gram * np.uint64(0x165667B19E3779F9))[:len(text) - GRAM + 1]
    least, size, width = (gram & ~_PLACE) | np.arange(len(gram), dtype=np.uint64), 1, length - GRAM + 1
    while 2 * size <= width:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    if size < width:
        least = np.minimum(least[:size - width], least[width - size:])
    anchor = (least & _PLACE).astype(np.int64)
    room = np.repeat(ends, np.diff(ends, prepend=0))[:len(anchor)] - np.arange(len(anchor)) >= length
    edge = np.ones(len(anchor), bool)
    edge[1:] = (anchor[1:] != anchor[:-1]) | (room[1:] != room[:-1])
    first = np.flatnonzero(edge)
    count = np.diff(first, append=len(anchor))
    real = room[first]
    return first[real], count[real], gram[anchor[first[real]]]


def _packs(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """pack, ids, known (false for a null id, which counts as the largest), ends and text of several documents together."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, texts, size = [], [], 0

        def packed() -> pd.DataFrame:
            ends = np.cumsum([len(t) for t in texts])
            return pd.DataFrame({"ids": [[np.iinfo(np.int64).max if i is None else int(i) for i in ids]], "known": [[i is not None for i in ids]], "ends": [ends], "text": [_pressed(np.frombuffer(b"".join(texts), np.uint8))]})

        for b in batches:
            for i, t in zip(b["id"], b["text"]):
                ids.append(i), texts.append(t or b"")
                size += len(texts[-1])
                if size >= PACK:
                    yield packed()
                    ids, texts, size = [], [], 0
        if ids:
            yield packed()

    rows = docs.select(F.col(id_col).cast("long").cast("string").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return stored(rows.mapInPandas(run, "ids array<long>, known array<boolean>, ends array<long>, text binary").withColumn("pack", F.monotonically_increasing_id()), "packs")


def _by_shard(key: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray]]:
    """Positions of the hashes that belong to each shard."""
    shard = (key >> np.uint64(32)) % np.uint64(shards)
    by = np.argsort(shard, kind="stable")
    edges = np.flatnonzero(np.diff(shard[by], prepend=np.uint64(shards)))
    for a, b in zip(edges, [*edges[1:], len(by)]):
        yield int(shard[by[a]]), by[a:b]


def _shared_anchors(packs: DataFrame, length: int, shards: int) -> DataFrame:
    """pack, shared: for each pack the anchors that another document also has (and rarely one more, as 32 bits are compared)."""
    def offer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for pack, ends, text in zip(b["pack"], b["ends"], b["text"]):
                first, _, key = anchored_strings(_opened(text, np.uint8), ends, length)
                doc = np.searchsorted(ends, first, side="right")
                by = np.lexsort((doc, key))
                key, doc = key[by], doc[by]
                new = np.concatenate([[True], key[1:] != key[:-1]])[:len(key)]
                more = np.concatenate([[False], (key[1:] == key[:-1]) & (doc[1:] != doc[:-1])])[:len(key)]
                key = np.concatenate([key[new], np.unique(key[more])])  # what several documents here have is sent twice
                out = [(s, pack, key[at].astype(np.uint32).tobytes()) for s, at in _by_shard(key, shards)]
                yield pd.DataFrame(out, columns=["shard", "pack", "keys"])

    def meet(group: pd.DataFrame) -> pd.DataFrame:
        parts = [np.frombuffer(k, np.uint32) for k in group["keys"]]
        values = np.sort(np.concatenate(parts))
        twice = np.unique(values[1:][values[1:] == values[:-1]])
        last = max(0, len(twice) - 1)
        shard = np.uint64(group["shard"].iloc[0])
        found = [np.unique(p[twice[np.minimum(np.searchsorted(twice, p), last)] == p]) if len(twice) else p[:0] for p in parts]
        return pd.DataFrame({"pack": group["pack"], "shared": [((shard << np.uint64(32)) | f).tobytes() for f in found]})

    return packs.select("pack", "ends", "text").mapInPandas(offer, "shard long, pack long, keys binary") \
        .groupBy("shard").applyInPandas(meet, "pack long, shared binary") \
        .where(F.length("shared") > 0).groupBy("pack").agg(F.collect_list("shared").alias("shared"))


def _with_repeats(runs: list[bytes], length: int) -> list[bytes]:
    """The runs with a string of `length` bytes whose hash occurs again. Equal strings have equal hashes, so no other run shares one."""
    text = np.frombuffer(b"".join(runs), np.uint8)
    sizes = np.array([len(r) for r in runs])
    counts = sizes - length + 1
    run = np.arange(len(runs)).repeat(counts)
    at = np.arange(len(run)) + (run * (length - 1))
    words, key = _words(text), np.zeros(len(at), np.uint64)
    for k in [*range(0, length - 8, 8), length - 8]:
        key = (key ^ words[at + k]) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(29)
    by = np.argsort(key)
    same = key[by[1:]] == key[by[:-1]]
    kept = np.zeros(len(runs), bool)
    kept[run[by[1:][same]]] = kept[run[by[:-1][same]]] = True
    return [r for r, k in zip(runs, kept.tolist()) if k]


def _earlier_copies(strings: dict[bytes, int], length: int) -> Iterator[tuple[bytes, np.ndarray]]:
    """For each run of bytes that may repeat another's, which of its start positions hold a string that a smaller document also has.

    `strings` maps distinct runs to the smallest document that has them.
    """
    runs = _with_repeats(list(strings), length)
    if not runs:
        return
    # A byte that differs from the last one keeps long rows of one byte apart.
    joined = np.frombuffer(b"".join(r + (b"\0" if r[-1] else b"\1") for r in runs), np.uint8)
    sizes = np.array([len(r) + 1 for r in runs])
    begin = np.cumsum(sizes) - sizes
    owner = np.fromiter((strings[r] for r in runs), np.int64, len(runs)).repeat(sizes)
    starts = np.arange(len(joined)) - begin.repeat(sizes) <= (sizes - 1 - length).repeat(sizes)
    order = suffix_array(joined, length)
    order = order[starts[order]]
    new = common_prefixes(joined, order, length)[order] < length
    group = np.flatnonzero(new)
    least = np.minimum.reduceat(owner[order], group)[np.cumsum(new) - 1]
    repeated = np.zeros(len(joined), bool)
    repeated[order] = least < owner[order]
    for r, a, n in zip(runs, begin.tolist(), sizes.tolist()):
        yield r, repeated[a:a + n - length]


def _repeated_places(packs: DataFrame, length: int, shards: int) -> DataFrame:
    """pack, places: start positions and lengths of bytes to remove, in the text of each pack."""
    def ship(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for pack, ids, ends, text, shared in zip(b["pack"], b["ids"], b["ends"], b["text"], b["shared"]):
                text = _opened(text, np.uint8)
                first, count, key = anchored_strings(text, ends, length)
                id_of = ids[np.searchsorted(ends, first, side="right")]
                short = (((key >> np.uint64(32)) % np.uint64(shards)) << np.uint64(32)) | (key & np.uint64(0xFFFFFFFF))
                at = np.flatnonzero(np.isin(short, np.concatenate([np.frombuffer(s, np.uint64) for s in shared])))
                raw = text.tobytes()
                # The smallest document of this pack stands for equal runs; the others are copies of it already.
                seen: dict[bytes, tuple[int, list[int]]] = {}
                copies = []
                for k, i, a, n in zip(at.tolist(), id_of[at].tolist(), first[at].tolist(), (count[at] + length - 1).tolist()):
                    run = raw[a:a + n]
                    known = seen.get(run)
                    if known is None or i < known[0]:
                        copies += [(x, n) for x in known[1]] if known else []
                        seen[run] = (i, [a], k)
                    elif i == known[0]:
                        known[1].append(a)
                    else:
                        copies.append((a, n))
                runs = list(seen.items())
                out = [(-1 - pack, pack, b"", b"", b"", np.array(copies, np.int32).tobytes())] if copies else []
                for s, chosen in _by_shard(key[[r[1][2] for r in runs]], shards) if runs else ():
                    part = [runs[c] for c in chosen.tolist()]
                    places = [(len(r), i, a) for r, (i, starts, _) in part for a in starts[:1]]
                    again = [(n, a) for n, (_, (_, starts, _)) in enumerate(part) for a in starts[1:]]
                    out.append((s, pack, _pressed(np.frombuffer(b"".join(r for r, _ in part), np.uint8)), np.array(places, np.int64).tobytes(),
                                np.array(again, np.int64).tobytes(), b""))
                yield pd.DataFrame(out, columns=["shard", "pack", "text", "places", "again", "copies"])

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        if group["shard"].iloc[0] < 0:
            return group[["pack", "copies"]].rename(columns={"copies": "places"})
        strings: dict[bytes, int] = {}
        parts = []
        for pack, text, places, again in zip(group["pack"], group["text"], group["places"], group["again"]):
            raw, rows = _opened(text, np.uint8).tobytes(), np.frombuffer(places, np.int64).reshape(-1, 3)
            stop = np.cumsum(rows[:, 0]).tolist()
            runs = [raw[a:b] for a, b in zip([0, *stop], stop)]
            for r, i in zip(runs, rows[:, 1].tolist()):
                if i < strings.get(r, i + 1):
                    strings[r] = i
            parts.append((pack, runs, rows, np.frombuffer(again, np.int64).reshape(-1, 2)))
        # Removed stretches of each run, as offset and length, for the smallest document that has it.
        cut: dict[bytes, list[tuple[int, int]]] = {}
        for r, repeated in _earlier_copies(strings, length):
            if repeated.any():
                edge = np.flatnonzero(np.diff(repeated, prepend=False, append=False))
                cut[r] = [(a, b - a + length - 1) for a, b in edge.reshape(-1, 2).tolist()]
        out = []
        for pack, runs, rows, again in parts:
            starts = rows[:, 2].tolist()
            every = [*zip(range(len(runs)), starts), *again.tolist()]
            ids = rows[:, 1].tolist()
            found = [(a + o, n) for k, a in every for o, n in ([(0, len(runs[k]))] if ids[k] > strings[runs[k]] else cut.get(runs[k], ()))]
            out.append((pack, np.array(found, np.int32).tobytes()))
        return pd.DataFrame(out, columns=["pack", "places"])

    shared = _shared_anchors(packs, length, shards)
    return packs.join(shared, "pack").select("pack", "ids", "ends", "text", "shared") \
        .mapInPandas(ship, "shard long, pack long, text binary, places binary, again binary, copies binary") \
        .groupBy("shard").applyInPandas(compare, "pack long, places binary") \
        .where(F.length("places") > 0).groupBy("pack").agg(F.collect_list("places").alias("places"))


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50) -> DataFrame:
    """id, kept (bytes), n_bytes, n_removed, n_spans for every row.

    Removed is every byte in a string of `length` bytes that also starts in a document with a
    smaller id. Ids are whole numbers; a null id counts as larger than all others. Rows that
    repeat an id don't count as smaller than each other. Null texts are empty.
    """
    packs = _packs(docs, id_col, text_col)
    size = packs.agg(F.sum(F.element_at("ends", -1))).first()[0] or 0
    places = _repeated_places(packs, length, max(1, size // PACK))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for ids, known, ends, text, places in zip(b["ids"], b["known"], b["ends"], b["text"], b["places"]):
                text = _opened(text, np.uint8)
                edge = np.zeros(len(text) + 1, np.int64)
                if places is not None:
                    rows = np.concatenate([np.frombuffer(p, np.int32).reshape(-1, 2) for p in places])
                    edge += np.bincount(rows[:, 0], minlength=len(edge)) - np.bincount(rows.sum(axis=1), minlength=len(edge))
                gone, out = np.cumsum(edge[:-1]) > 0, []
                for i, has_id, a, e in zip(ids.tolist(), known, [0, *ends[:-1]], ends):
                    here = gone[a:e]
                    spans = int(np.count_nonzero(here[1:] & ~here[:-1]) + (here[:1].sum()))
                    out.append((str(i) if has_id else None, text[a:e][~here].tobytes(), e - a, int(here.sum()), spans))
                yield pd.DataFrame(out, columns=["id", "kept", "n_bytes", "n_removed", "n_spans"])

    return packs.join(places, "pack", "left").select("ids", "known", "ends", "text", "places") \
        .mapInPandas(cut, "id string, kept binary, n_bytes long, n_removed long, n_spans long").withColumn("id", F.col("id").cast("long"))


def run_substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes that an earlier document has."""
    return remove_repeated_strings(read_table(spark, folder, "documents")) \
        .select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
