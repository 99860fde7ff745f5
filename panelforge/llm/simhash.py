"""Near-duplicate groups by SimHash fingerprints and deletion-variant signatures.

Two fingerprints within d bits, cut into d // 2 + 1 segments, have one segment that differs in at
most one bit. Every fingerprint is therefore indexed under each of its segments with one bit
wiped out, once for every bit. Two such segments always share an entry, so an equality join finds
every link, and the join condition counts the differing bits of the whole fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.common import map_with_ids, read_table, stored
from panelforge.llm.components import connected_components

BITS = 64
#: Shingle hashes that are held as single bits at once.
_CHUNK = 1 << 16


def fingerprint(text: bytes | None, shingle: int = 4, seed: int = 42) -> int:
    """SimHash of the text's word shingles, as a signed 64-bit number.

    A-Z are lowered, words end at ASCII white space. Fewer words than a shingle form one shingle;
    no word at all (also a null text) gives zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32).tolist()
    starts, ends = [0, *(g + 1 for g in gaps)], [*gaps, len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts, ends[shingle - 1:] or ends[-1:])], "<u8")
    ones = sum(np.unpackbits(hashes[i:i + _CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
               for i in range(0, len(hashes), _CHUNK))
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4) -> DataFrame:
    """id, fp for every row."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"id": b["id"], "fp": [fingerprint(t, shingle) for t in b["text"]]})

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return map_with_ids(rows, run, "fp long")


def fingerprint_links(points: DataFrame, distance: int = 4) -> DataFrame:
    """Pairs (a, b) of `node` whose `fp` differ in at most `distance` bits; `points` holds each fp once."""
    parts = distance // 2 + 1
    cuts = [BITS * i // parts for i in range(parts + 1)]
    signed = lambda x: x - (1 << BITS) if x >> (BITS - 1) else x
    masks = [signed(sum(1 << i for i in range(lo, hi) if i != wiped)) for lo, hi in zip(cuts, cuts[1:]) for wiped in range(lo, hi)]
    variants = F.transform(F.array(*[F.lit(m) for m in masks]),
                           lambda m, i: F.struct(i.alias("wiped"), F.col("fp").bitwiseAND(m).alias("rest")))
    index = points.select("node", "fp", F.explode(variants).alias("v")).select("node", "fp", "v.wiped", "v.rest")
    x, y = index.alias("x"), index.alias("y")
    differ = F.col("x.fp").bitwiseXOR(F.col("y.fp"))
    # Equal segments meet under each of their bits; only the first of these counts.
    first = F.col("x.wiped").isin(cuts[:-1]) | (F.getbit(differ, F.col("x.wiped")) == 1)
    near = (F.col("x.fp") < F.col("y.fp")) & (F.bit_count(differ) <= distance) & first
    # Spark takes the index to be as small as the points and would broadcast it, though it has 64 entries for each.
    return x.join(y.hint("merge"), (F.col("x.wiped") == F.col("y.wiped")) & (F.col("x.rest") == F.col("y.rest")) & near) \
        .select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                    distance: int = 4) -> DataFrame:
    """id, fp, component for every row; component is the smallest id of the group.

    Groups are the connected components of fingerprints within `distance` bits. Rows with equal
    fingerprints form one point, so copies are never paired with each other. Rows without an id
    link others like any row; a group without any id has a null component.
    """
    rows = stored(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    points = stored(rows.groupBy("fp").agg(F.min("id").alias("least")).withColumn("node", F.col("fp")), "fingerprint-points")
    groups = connected_components(fingerprint_links(points, distance))
    # Whatever grows with the documents is merged, so that none of it passes through the driver.
    grouped = points.join(groups.hint("merge"), "node", "left").select("fp", "least", F.coalesce("component", "node").alias("root"))
    least = grouped.groupBy("root").agg(F.min("least").alias("component"))
    labels = grouped.join(least.hint("merge"), "root").select(F.col("fp").alias("f"), "component")
    return rows.join(stored(labels, "fingerprint-groups").hint("merge"), F.col("fp") == F.col("f"), "left").select("id", "fp", "component")


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of the whole documents table: 4-word shingles, at most 4 differing bits."""
    return near_duplicates(read_table(spark, folder, "documents")) \
        .select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
                F.col("component").alias("component_id"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates: that of the smallest id, or any if none has an id.

    Groups are formed over hashes of id and text, which every row has, also without an id.
    """
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    groups = near_duplicates(keyed, "_key").select(F.col("id").alias("_key"), "component").distinct()
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_key")
    kept = keyed.select("_key", "doc_id").join(groups, "_key").groupBy("component").agg(F.min(order).alias("first")).select("first._key")
    return keyed.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).select(*docs.columns)
