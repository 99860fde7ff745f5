"""Exact ranks over sorted ranges of rows, so that no task has to hold a whole group.

Rows are dealt into ranges of (group, value). A rank is the place within the range plus the number
of rows of the group in earlier ranges. Equal values may spread over several ranges; a small table
of the ranges' edges tells where such a run of ties began.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import written


def distributed_rank(df: DataFrame, by: list[str], value: str | Column, out: str = "rank", count_as: str | None = None,
                     desc: bool = False) -> DataFrame:
    """Add the rank of `value` within `by`: ties share the lowest rank, NULL has none.

    `count_as` names a further column with the number of ranked rows in the group. NULL groups are
    groups like any other. Ranks equal those of a `rank()` window over whole groups.
    """
    x = F.col(value) if isinstance(value, str) else value
    keep = df.columns
    spread = F.xxhash64(*[c for c, t in df.dtypes if not t.startswith("map")])
    d = df.withColumn("_x", x)
    order = [F.col("_x").desc() if desc else F.col("_x").asc()]
    dealt = written(d.withColumn("_salt", spread).repartitionByRange(*by, *order, "_salt")
                    .drop("_salt").withColumn("_part", F.spark_partition_id()), "ranges")
    ranged = dealt.where("_x IS NOT NULL")
    within = Window.partitionBy(*by, "_part").orderBy(*order)
    first, last = (F.max, F.min) if desc else (F.min, F.max)
    edges = ranged.groupBy(*by, "_part", "_x").agg(F.count(F.lit(1)).alias("_c")) \
        .groupBy(*by, "_part").agg(F.sum("_c").alias("_n"), first("_x").alias("_first"), last("_x").alias("_last"),
                                   (F.max_by if not desc else F.min_by)("_c", "_x").alias("_ties"))
    earlier = Window.partitionBy(*by).orderBy("_part")
    edges = edges.withColumn("_before", F.coalesce(F.sum("_n").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))) \
        .withColumn("_total", F.sum("_n").over(Window.partitionBy(*by)))
    # Where the run of each range's last value begins: the least such place over all ranges that end in the value.
    edges = edges.withColumn("_run", F.min(F.col("_before") + F.col("_n") - F.col("_ties")).over(Window.partitionBy(*by, "_last")))
    starts = edges.select(*[F.col(c).alias(f"_s_{c}") for c in by], F.col("_last").alias("_s_x"), F.col("_run").alias("_start")).distinct()
    same = F.lit(True)
    for c in by:
        same = same & F.col(c).eqNullSafe(F.col(f"_s_{c}"))
    edges = edges.join(starts, same & (F.col("_first") == F.col("_s_x")), "left") \
        .select(*[F.col(c).alias(f"_e_{c}") for c in by], F.col("_part").alias("_e_part"), "_first", "_before", "_start", "_total")
    local = ranged.withColumn("_r", F.rank().over(within))
    same = F.col("_part") == F.col("_e_part")
    for c in by:
        same = same & F.col(c).eqNullSafe(F.col(f"_e_{c}"))
    rank = F.when(F.col("_x") == F.col("_first"), F.coalesce("_start", "_before") + 1).otherwise(F.col("_before") + F.col("_r"))
    more = [F.col("_total").alias(count_as)] if count_as else []
    ranked = local.join(edges, same).select(*keep, rank.cast("long").alias(out), *more)
    unranked = dealt.where("_x IS NULL").select(*keep, *[F.lit(None).cast("long").alias(c) for c in (out, count_as) if c])
    return ranked.unionByName(unranked)
