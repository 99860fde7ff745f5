"""Merkle manifest of a dataset: one hash for the whole, and a short proof for each document.

Documents are leaves, in the order of their ids within each source. Their places come from bitmaps of
ids, one bit per id in words of 64, which tasks build apart and merge by OR. Two levels of counted bits
stand before each word, so the place of an id is a lookup and a bit count; documents are never sorted.
A node's place says which run of sixteen it joins and in which slot, so each level is one grouping into
slots. The sources' topmost hashes form a tree of the same kind, whose top is the root.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelforge.llm.common import read_table, stored
from panelforge.operators.ranks import distributed_rank

#: Nodes that one parent takes, as a power of two.
FAN_BITS = 4
FAN = 1 << FAN_BITS
#: Words of 64 ids whose bits are counted together, as a power of two.
BLOCK_BITS = 12


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf_hash(*columns: Column) -> Column:
    """Hash of a row's columns: `-` for null, else the length in bytes, a colon and the value."""
    text = [c.cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text])


def _word(i: str) -> Column:
    return F.shiftright(i, 6)


def id_places(rows: DataFrame) -> DataFrame:
    """grp, word, bits, before, n: for each word of a group's bitmap its ids, how many come before it, and the group's number of ids."""
    words = rows.select("grp", _word("id").alias("word"), F.expr("shiftleft(1L, int(id & 63))").alias("bit")) \
        .groupBy("grp", "word").agg(F.bit_or("bit").alias("bits")).withColumn("block", F.shiftright("word", BLOCK_BITS))
    words = stored(words, "bitmaps")
    earlier = lambda *by: Window.partitionBy(*by[:-1]).orderBy(by[-1]).rowsBetween(Window.unboundedPreceding, -1)
    ones = F.bit_count("bits")
    blocks = words.groupBy("grp", "block").agg(F.sum(ones).alias("ones")) \
        .select("grp", "block", F.coalesce(F.sum("ones").over(earlier("grp", "block")), F.lit(0)).alias("start"),
                F.sum("ones").over(Window.partitionBy("grp")).alias("n"))
    inner = words.withColumn("inner", F.coalesce(F.sum(ones).over(earlier("grp", "block", "word")), F.lit(0)))
    return inner.join(blocks, ["grp", "block"]).select("grp", "word", "bits", (F.col("start") + F.col("inner")).alias("before"), "n")


def with_places(rows: DataFrame) -> DataFrame:
    """Add the place of each id within its group (from 0) and the group's number of ids."""
    lower = F.expr("bits & ~shiftleft(-1L, int(id & 63))")
    return rows.withColumn("word", _word("id")).join(id_places(rows), ["grp", "word"]) \
        .withColumn("place", F.col("before") + F.bit_count(lower)).drop("word", "bits", "before")


def _slots(nodes: DataFrame) -> DataFrame:
    """One row for each run of sixteen places: its nodes in order, and their hash. A group's lone node passes as it is.

    Of nodes that claim one slot the smallest takes it.
    """
    slot = F.col("place") % FAN
    runs = nodes.groupBy("grp", "n", F.shiftright("place", FAN_BITS).alias("place")) \
        .agg(*[F.min(F.when(slot == i, F.col("node"))).alias(f"s{i}") for i in range(FAN)])
    members = F.filter(F.array(*[f"s{i}" for i in range(FAN)]), lambda m: m.isNotNull())
    runs = runs.select("grp", "place", "n", members.alias("members"))
    joined = F.array_join(F.transform("members", lambda m: m["hash"]), "")
    return runs.withColumn("hash", F.when(F.col("n") == 1, joined).otherwise(digest(joined)))


def grow(leaves: DataFrame) -> list[DataFrame]:
    """The levels of each group's tree from leaves (grp, place, n, node), where node begins with its hash."""
    levels, left = [], leaves.agg(F.max("n")).first()[0] or 0
    nodes = leaves
    while left > 1 or not levels:
        levels.append(stored(_slots(nodes), "tree"))
        nodes = levels[-1].select("grp", "place", F.ceil(F.col("n") / FAN).alias("n"), F.struct("hash").alias("node"))
        left = -(-left // FAN)
    return levels


def _down(level: DataFrame, above: DataFrame) -> DataFrame:
    """Each member of a level's runs with its path: what stands before and after it in its run, then its parent's path."""
    hashes = F.transform("members", lambda m: m["hash"])
    members = level.join(above, ["grp", "place"]).select("grp", "n", "place", "path", hashes.alias("hashes"), F.posexplode("members").alias("slot", "node"))
    part = lambda a, n: F.array_join(F.slice("hashes", a, n), "")
    step = F.when(F.col("n") > 1, F.struct(part(F.lit(1), F.col("slot")).alias("before"), part(F.col("slot") + 2, F.lit(FAN)).alias("after")))
    return members.select("grp", (F.col("place") * FAN + F.col("slot")).alias("place"), "node", F.concat(F.array(step), "path").alias("path"))


def descend(levels: list[DataFrame], top: DataFrame) -> DataFrame:
    """grp, place, node, path of every leaf; `top` (grp, path) holds what each group's path ends with."""
    paths = top.select("grp", F.lit(0).cast("long").alias("place"), "path")
    for level in levels[:0:-1]:
        paths = _down(level, paths).drop("node")
    return _down(levels[0], paths)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(path, leaf, lambda h, s: F.when(s.isNull(), h).otherwise(digest(s["before"], h, s["after"])))


def manifest(rows: DataFrame, group_col: str, id_col: str, leaf_col: str) -> DataFrame:
    """Every row's columns with `subroot`, `root`, and `path`: the siblings that prove the leaf, from its own run up to the root.

    Groups may have any number of rows. Of rows that repeat an id in a group the one with the smallest leaf
    is listed. Rows without an id aren't listed; they come back with null in the three columns.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))  # null first, then by bytes
    rows = stored(rows.select(key.alias("grp"), F.col(id_col).cast("long").alias("id"), F.struct(F.col(leaf_col).alias("hash"), F.struct("*").alias("row")).alias("node")),
                  "leaves")
    levels = grow(with_places(rows.where("id IS NOT NULL")).select("grp", "place", "n", "node"))
    subroots = levels[-1].select("grp", "hash")
    ranked = distributed_rank(subroots, [], "grp")
    sources = grow(ranked.select(F.lit("").alias("grp"), (F.col("rank") - 1).alias("place"), F.lit(subroots.count()).cast("long").alias("n"),
                                 F.struct("hash", F.col("grp").alias("source")).alias("node")))
    root = sources[-1].select("grp", "hash")
    none = F.array().cast("array<struct<before:string,after:string>>")
    tops = descend(sources, root.select("grp", none.alias("path"))).select(F.col("node.source").alias("grp"), "path", F.col("node.hash").alias("subroot"))
    tops = stored(tops.crossJoin(F.broadcast(root.select(F.col("hash").alias("root")))), "roots")  # one row
    listed = descend(levels, tops.select("grp", "path")).join(tops.drop("path"), "grp")
    rest = rows.where("id IS NULL").select("node", *[F.lit(None).cast(t).alias(c) for c, t in listed.select("subroot", "root", "path").dtypes])
    return listed.select("node", "subroot", "root", "path").unionByName(rest).select("node.row.*", "subroot", "root", "path")


def run_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Leaf, proof and roots of every document, and whether a later state of it, with some texts in lower case, still leads to the root."""
    docs = read_table(spark, folder, "documents")
    leaf = lambda text: leaf_hash(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    lowered = F.translate("text", ascii_uppercase, ascii_lowercase)
    changed = (F.crc32(F.col("doc_id").cast("string")) % 5 == 0) & (lowered != F.col("text"))
    rows = docs.select("doc_id", "source", leaf(F.col("text")).alias("leaf"), F.when(changed, leaf(lowered)).alias("found"))
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s["before"], s["after"])), "")
    return manifest(rows, "source", "doc_id", "leaf").select(
        "doc_id", "leaf", "subroot", "root", digest(siblings).alias("proof_sha256"), fold(F.coalesce("found", "leaf"), F.col("path")).alias("folded_root")) \
        .withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
