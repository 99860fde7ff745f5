"""Panel reshaping: de-duplication, month grids, forward filling and exact-month lags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.dates import month_end_from_index, month_index


def dedup_first(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the first in `order` (give a total order for a deterministic result)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def prefer_source(df: DataFrame, keys: list[str], preferred: Column,
                  tie_break: list[Column] | None = None) -> DataFrame:
    """Keep a lone row; of two keep the preferred one; drop groups of three or more."""
    w = Window.partitionBy(*keys)
    order = [F.when(preferred, 0).otherwise(1)] + (tie_break or [])
    ranked = (df.withColumn("_n", F.count(F.lit(1)).over(w))
              .withColumn("_rn", F.row_number().over(w.orderBy(*order))))
    return ranked.filter((F.col("_n") <= 2) & (F.col("_rn") == 1)).drop("_n", "_rn")


def expand_intervals(df: DataFrame, start: str, end: str, freq: str = "day", out: str = "date") -> DataFrame:
    """One row per day (or month end) from start to end, both included."""
    if freq == "day":
        seq = F.sequence(F.col(start), F.col(end))
        return df.withColumn(out, F.explode(F.when(F.col(end) >= F.col(start), seq)))
    mi0, mi1 = month_index(start), month_index(end)
    seq = F.when(mi1 >= mi0, F.sequence(mi0, mi1))
    return (df.withColumn("_mi", F.explode(seq))
            .withColumn(out, month_end_from_index("_mi")).drop("_mi"))


def complete_panel(df: DataFrame, keys: list[str], date: str, out: str = "eom",
                   flag: str = "data_available") -> DataFrame:
    """Fill each entity's span with one row per month end from its first to its last row.

    Rows of `df` must be unique per (keys, month). Months without a row get NULL data
    columns and flag 0. The grid is joined back on (keys, month), an equi-join that
    spreads a long-lived entity over many tasks.
    """
    data = df.withColumn("_mi", month_index(date))
    span = data.groupBy(*keys).agg(F.min("_mi").alias("_a"), F.max("_mi").alias("_b"))
    grid = span.select(*keys, F.explode(F.sequence("_a", "_b")).alias("_mi"))
    j = grid.join(data.withColumn(flag, F.lit(1)), keys + ["_mi"], "left")
    return (j.withColumn(flag, F.coalesce(F.col(flag), F.lit(0)))
            .withColumn(out, month_end_from_index("_mi"))
            .withColumnRenamed("_mi", "mi"))


def populate_forward(df: DataFrame, keys: list[str], date: str, max_months: int,
                     out: str = "month_end") -> DataFrame:
    """Repeat each row at every month end from its own month while before the month of
    the entity's next row and before the month end `max_months` later."""
    w = Window.partitionBy(*keys).orderBy(date)
    mi = month_index(date)
    nxt = month_index(F.lead(date).over(w))
    stop = F.least(F.coalesce(nxt, mi + max_months), mi + max_months)
    r = df.withColumn("_mi0", mi).withColumn("_stop", stop)
    r = r.withColumn("_mi", F.explode(F.when(F.col("_stop") > F.col("_mi0"),
                                              F.sequence(F.col("_mi0"), F.col("_stop") - 1))))
    return r.withColumn(out, month_end_from_index("_mi")).drop("_mi0", "_stop", "_mi")


class MonthLag:
    """Exact calendar-month lags within an entity: the value k months earlier, or NULL.

    Uses a range frame on the month index, so a missing month gives NULL rather than
    the previous row, and every lag of a job shares one sort of the entity's rows.
    """

    def __init__(self, keys: list[str], mi: str = "mi"):
        self.w = Window.partitionBy(*keys).orderBy(F.col(mi))

    def value(self, c: str | Column, k: int) -> Column:
        c = F.col(c) if isinstance(c, str) else c
        return F.first(c).over(self.w.rangeBetween(-k, -k))

    def exists(self, k: int) -> Column:
        return F.count(F.lit(1)).over(self.w.rangeBetween(-k, -k)) > 0

    def frame(self, lo: int, hi: int):
        """Window over months (current - lo) .. (current - hi), lo >= hi."""
        return self.w.rangeBetween(-lo, -hi)


def require_min_obs(df: DataFrame, by: list[str], col: str, n: int) -> DataFrame:
    """Keep every row of the groups that have at least n non-NULL values of `col`."""
    counts = df.groupBy(*by).agg(F.count(col).alias("_cnt")).filter(F.col("_cnt") >= n).drop("_cnt")
    return df.join(counts, by, "left_semi")
