"""Mix sources to target weights by pivotal (dependent) rounding.

Each source gets a target number of words, so each of its documents should appear
`target / source size` times. The whole part is certain; the fraction is a probability that
must become 0 or 1. Independent draws would miss the target by the luck of a few long
documents. Pivotal rounding instead lets two documents of like size fight for their joint
probability: one becomes certain or out, the other carries the rest on. Blocks of documents are
rounded where they lie, and the one undecided document of each block meets those of other
blocks in a reduction tree, so no source is ever gathered in one task.

Everything is DataFrame functions. Draws hash the document ids, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelforge.llm.common import WORD, read_table, stored

#: Documents that one block rounds, and blocks that one node of the tree joins.
FAN_IN = 32
#: Size classes for each doubling of the number of words.
CLASSES = 16


def _uniform(*cols: Column) -> Column:
    """A number in [0, 1) that depends on the given values alone."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / F.lit(float(1 << 53))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """One row per source: source, source_size, target.

    Sources in code point order, null last, take the weights in turn and share `share` times
    all words. No target exceeds `most` times its source; what is cut off goes to the others by
    weight. With sources ordered by cap over weight, the capped ones are a prefix, so running
    sums give the level at which the rest settles. Works on one row per source.
    """
    one = F.lit(1)
    w = F.array(*[F.lit(float(x)) for x in weights])
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.partitionBy(one).orderBy(F.asc_nulls_last("source"))) - 1
    per = per.withColumn("weight", F.get(w, F.pmod(turn, F.lit(len(weights))))) \
             .withColumn("cap", F.col("source_size") * F.lit(float(most)))
    order = Window.partitionBy(one).orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(0, Window.unboundedFollowing)
    every = Window.partitionBy(one)
    level = (F.sum("source_size").over(every) * F.lit(float(share)) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) \
        / F.sum("weight").over(onward)
    per = per.withColumn("level", level)
    free = F.col("level") * F.col("weight") <= F.col("cap")
    settled = F.max(F.when(free, F.col("level"))).over(every)
    target = F.least("cap", F.coalesce(settled * F.col("weight"), F.col("cap")))
    return per.select("source", "source_size", target.alias("target"))


def _round_blocks(units: DataFrame) -> DataFrame:
    """Round each (source, block) of undecided units to at most one undecided unit.

    The two units' joint mass stays the same in every fight and each keeps its own expected
    value. Returns source, block, done (decided units with `take` 0 or 1) and left (the
    undecided one).
    """
    unit = F.struct("size", "draw", "id", "p")
    blocks = units.groupBy("source", "block").agg(F.sort_array(F.collect_list(unit)).alias("u"))

    def fight(s: Column, x: Column) -> Column:
        a, total = s["left"], s["left"]["p"] + x["p"]
        low, u = total < 1, _uniform(s["left"]["draw"], x["draw"], F.lit(1))
        x_stays = F.when(low, u * total < x["p"]).otherwise(u * (2 - total) < 1 - x["p"])
        out, stay = F.when(x_stays, a).otherwise(x), F.when(x_stays, x).otherwise(a)
        left = F.struct(stay["size"].alias("size"), stay["draw"].alias("draw"), stay["id"].alias("id"),
                        F.when(low, total).otherwise(total - 1).alias("p"))
        gone = F.struct(out["id"].alias("id"), out["size"].alias("size"), F.when(low, 0).otherwise(1).alias("take"))
        return F.struct(left.alias("left"), F.concat(s["done"], F.array(gone)).alias("done"))

    id_type = units.schema["id"].dataType.simpleString()
    start = F.struct(F.get("u", F.lit(0)).alias("left"),
                     F.array().cast(f"array<struct<id:{id_type},size:bigint,take:int>>").alias("done"))
    rounded = F.aggregate(F.slice("u", 2, F.greatest(F.size("u") - 1, F.lit(0))), start, fight)
    return blocks.select("source", "block", rounded.alias("r")).select("source", "block", "r.left", "r.done")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per input row: id, source, size (words; 0 for a null text), source_size,
    target, copies and taken (= copies * size). `most` must be a whole number of repeats for the
    bound on single documents to hold exactly. A null source is a source of its own; rows that
    repeat an id are separate units; an empty table gives an empty result.
    """
    sizes = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                               F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                               F.xxhash64(text_col).alias("sig")), "sizes")
    size_class = F.floor(F.log2(F.col("size") + 1) * CLASSES)
    counts = sizes.groupBy("source", size_class.alias("cls")).agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    before = Window.partitionBy("source").orderBy("cls").rowsBetween(Window.unboundedPreceding, -1)
    plan = counts.select(F.col("source").alias("s"), "cls", "n",
                         F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")) \
        .join(source_targets(counts, weights, share, most), F.col("s").eqNullSafe(F.col("source"))) \
        .select("s", F.col("cls").alias("c"), "n", "offset", "source_size", "target", F.floor(rate).alias("whole"),
                (rate - F.floor(rate)).alias("p"))
    plan = stored(plan, "mix-plan")
    # Texts take part in the draws, so that rows without an id differ too. A document's place in the order by size, to within its size class; blocks cut that order.
    draw = F.xxhash64(F.col("id"), F.col("sig"))
    place = F.col("offset") + _uniform(F.col("id"), F.col("sig"), F.lit(2)) * F.col("n")
    units = sizes.withColumn("cls", size_class) \
        .join(plan, F.col("source").eqNullSafe(F.col("s")) & (F.col("cls") == F.col("c"))) \
        .select("id", "source", "size", "whole", "p", draw.alias("draw"), F.floor(place / FAN_IN).alias("block"))
    certain = units.where("p <= 0").select("id", "source", "size", F.lit(0).alias("take"))
    blocks = (plan.agg(F.max(F.col("offset") + F.col("n"))).first()[0] or 0) // FAN_IN + 1
    undecided, decided = units.where("p > 0").select("id", "source", "size", "p", "draw", "block"), [certain]
    while True:
        level = stored(_round_blocks(undecided), "mix-level")
        decided.append(level.select("source", F.explode("done").alias("d")).select("d.id", "source", "d.size", "d.take"))
        undecided = level.select("left.id", "source", "left.size", "left.p", "left.draw", F.floor(F.col("block") / FAN_IN).alias("block"))
        if blocks <= 1:
            break
        blocks = -(-blocks // FAN_IN)
    last = (_uniform(F.col("draw"), F.lit(3)) < F.col("p")).cast("int")
    decided.append(undecided.select("id", "source", "size", last.alias("take")))
    out = decided[0]
    for d in decided[1:]:
        out = out.unionByName(d)
    per = plan.groupBy("s").agg(*[F.first(c).alias(c) for c in ("source_size", "target", "whole")])
    copies = (F.col("whole") + F.col("take")).cast("long")
    return out.join(per, F.col("source").eqNullSafe(F.col("s"))) \
        .select("id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def run_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of the whole documents table: weights 3, 1, 2 in turn, 150% of all words, twice a source at most."""
    return mix_sources(read_table(spark, folder, "documents")) \
        .select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "source", "copies")


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, numbered by `copy` from 1, which replaces a column of that name.

    Id and text together tell documents apart, so ids may be missing or repeat. Rows equal in both
    all appear as often as the most frequent of them.
    """
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    copies = mix_sources(keyed, "_key").groupBy("id").agg(F.max("copies").alias("copies")).where("copies > 0") \
        .select(F.col("id").alias("_mix_key"), F.col("copies").alias("mix_copies"))
    return keyed.join(copies, F.col("_key") == F.col("_mix_key")) \
        .select(*[keyed[c] for c in docs.columns if c != "copy"], F.explode(F.sequence(F.lit(1), F.col("mix_copies").cast("int"))).alias("copy"))
