"""Find documents that hold benchmark items, by greedy string tiling.

Documents and items share a seed if they have a run of `least` words in common. For each such
pair the longest common run of unmarked words is marked as a tile, again and again, until none of
`least` words is left. Tiles may lie in any order, so reordered passages count. A document is
contaminated if tiles cover enough of an item. Candidate runs are found by rolling Karp-Rabin
hashes and then compared word by word.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.common import map_with_ids, read_table

#: Letters and digits; case and punctuation don't tell passages apart.
_WORDS = re.compile(r"\w+")
#: Base and modulus of the rolling hash. Products of two residues fit 64 bits.
_BASE, _PRIME = 1_000_003, (1 << 31) - 1


def words_of(text: str | None) -> list[str]:
    return _WORDS.findall((text or "").lower())


def rolling_hashes(ids: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hash of every run of `length` ids, by doubling: h(a + b) = h(a) * base^|b| + h(b)."""
    if len(ids) < length:
        return np.empty(0, np.int64)
    size, power, block = 1, _BASE, (ids.astype(np.int64) + 1) % _PRIME
    out, done = None, 0
    left = length
    while left:
        if left & 1:
            part = block[done:]
            out = part if out is None else (out[:len(part)] * power + part[:len(out)]) % _PRIME
            done += size
        left >>= 1
        if left:
            block = (block[:-size] * power + block[size:]) % _PRIME if len(block) > size else block[:0]
            size, power = 2 * size, power * power % _PRIME
    return out[:len(ids) - length + 1]


def _longest_match(doc: np.ndarray, item: np.ndarray, least: int) -> tuple[int, int, int]:
    """Start in doc, start in item and length of a longest common run of ids >= 0; length 0 if under `least`."""
    def match(length: int) -> tuple[int, int] | None:
        free = lambda x: np.flatnonzero(np.convolve(x < 0, np.ones(length, int), "valid") == 0) if len(x) >= length else np.empty(0, int)
        d, i = free(doc), free(item)
        if not len(d) or not len(i):
            return None
        starts = defaultdict(list)
        for at, h in zip(i.tolist(), rolling_hashes(item, length)[i].tolist()):
            starts[h].append(at)
        hashes = rolling_hashes(doc, length)[d]
        for k in np.flatnonzero(np.isin(hashes, list(starts))).tolist():
            for at in starts[int(hashes[k])]:
                if np.array_equal(doc[d[k]:d[k] + length], item[at:at + length]):
                    return int(d[k]), at
        return None

    low, best, high = least, None, min(len(doc), len(item))
    while low <= high:  # a common run holds common runs of every smaller length
        mid = low if best is None else (low + high + 1) // 2
        if found := match(mid):
            best, low = (*found, mid), mid + 1
        elif best is None:
            return 0, 0, 0
        else:
            high = mid - 1
    return best or (0, 0, 0)


def tiled_words(doc: np.ndarray, item: np.ndarray, least: int) -> int:
    """Words of `item` that greedy tiles of `least` or more words cover; negative ids match nothing."""
    doc, item, covered = doc.copy(), item.copy(), 0
    while True:
        d, i, n = _longest_match(doc, item, least)
        if not n:
            return covered
        doc[d:d + n], item[i:i + n] = -1, -1
        covered += n


class _Items:
    """Benchmark items as word ids, with the seeds that start in each."""

    def __init__(self, items: list[tuple], least: int):
        self.ids: dict[str, int] = {}
        self.items = [(key, np.array([self.ids.setdefault(w, len(self.ids)) for w in words_of(text)], np.int64)) for key, text in items]
        self.least = least
        owners = defaultdict(set)
        for k, (_, words) in enumerate(self.items):
            # An item shorter than a seed must be there as a whole.
            for h in rolling_hashes(words, min(least, len(words))).tolist() if len(words) else []:
                owners[min(least, len(words)), h].add(k)
        self.seeds = {n: {h: v for (m, h), v in owners.items() if m == n} for n in {m for m, _ in owners}}
        self.sorted = {n: np.array(sorted(x), np.int64) for n, x in self.seeds.items()}

    def matches(self, text: str | None) -> Iterator[tuple]:
        """Item, words covered and words in the item, for each item with a seed in the text."""
        words = words_of(text)
        doc = np.fromiter((self.ids.get(w, -1) for w in words), np.int64, len(words))
        near = defaultdict(list)
        for n, known in self.sorted.items():
            hashes = rolling_hashes(doc, n)
            at = np.searchsorted(known, hashes)
            for start in np.flatnonzero(known[np.minimum(at, len(known) - 1)] == hashes).tolist():
                for k in self.seeds[n][int(hashes[start])]:
                    near[k].append((start, n))
        for k, starts in near.items():
            key, item = self.items[k]
            # Only words inside seeds of this item can be in a tile; runs stay apart by a -1.
            keep = np.zeros(len(doc) + 1, bool)
            for start, n in starts:
                keep[start:start + n] = True
            edge = keep | np.concatenate([[False], keep[:-1]])
            part = np.where(keep, np.append(doc, -1), -1)[edge]
            yield key, tiled_words(part, item, min(self.least, len(item))), len(item)


def contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                 item_text_col: str = "text", least: int = 5, coverage: float = 0.8, block: int = 5000) -> DataFrame:
    """id, item, covered and coverage for each document that holds an item.

    At least `coverage` of the item's words must lie in common runs of `least` words or more; an
    item of fewer words must be there whole. Items go to the tasks in blocks of at most `block`
    rows, one pass over the documents for each, so the size of what is sent has a bound however
    large the benchmark is. Empty and null texts match nothing; equal items each give a row.
    """
    keyed = items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).where("text is not null")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    item_type = keyed.schema["item"].dataType
    blocks = -(-keyed.count() // block)

    def one_pass(part: list[tuple]) -> DataFrame:
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            known = _Items(part, least)
            for b in batches:
                found = [(i, k, c, c / n) for i, t in zip(b["id"], b["text"]) for k, c, n in known.matches(t) if c >= coverage * n]
                yield pd.DataFrame(found, columns=["id", "item", "covered", "coverage"])
        return map_with_ids(rows, run, "item string, covered long, coverage double").withColumn("item", F.col("item").cast(item_type))

    out = None
    for k in range(max(blocks, 1)):
        part = keyed.where(F.pmod(F.xxhash64("item", "text"), F.lit(max(blocks, 1))) == k)
        found = one_pass([tuple(r) for r in part.withColumn("item", F.col("item").cast("string")).collect()])
        out = found if out is None else out.unionByName(found)
    return out


def run_contaminated(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds an item of the benchmark table, with the items."""
    return contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")) \
        .select(F.col("id").alias("doc_id"), F.col("item").alias("item_id"), "covered", "coverage")


def clean_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without contaminated ones. The text decides, so ids may be missing or repeat."""
    texts = docs.select(F.xxhash64("text").alias("sig"), "text")
    found = contaminated(texts, read_table(spark, folder, "benchmark"), id_col="sig").select(F.col("id").alias("found_sig")).distinct()
    return docs.join(found, F.xxhash64("text") == F.col("found_sig"), "left_anti")
