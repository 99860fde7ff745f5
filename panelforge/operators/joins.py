"""Join patterns that Spark has no single operator for: validity intervals and as-of lookups.

Both are rewritten as equi-joins so that Spark can hash-partition the fact table on
(key, date) and AQE can split skewed partitions; no operator here keys a window on a
single entity of the fact table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.dates import month_index

FAR_FUTURE = "9999-12-31"


def resolve_overlaps(hist: DataFrame, keys: list[str], start: str, end: str,
                     priority: list[Column] | None = None) -> DataFrame:
    """Cut a history of validity spells into non-overlapping pieces.

    Where spells of one key overlap, the piece goes to the spell with the highest
    priority (default: the latest start). A NULL end is open. The result keeps every
    column of `hist`, with `start`/`end` narrowed to the piece, so an interval join
    against it matches at most one row. Histories are small dimensions (a few spells
    per key), so the self-join here never touches fact rows.
    """
    priority = priority or [F.col(start).desc()]
    h = hist.withColumn("_end", F.coalesce(F.col(end), F.lit(FAR_FUTURE).cast("date")))
    # Elementary boundaries: every start and every day after an end.
    bounds = (h.select(*keys, F.col(start).alias("_b"))
              .unionByName(h.select(*keys, F.date_add("_end", 1).alias("_b")))
              .distinct())
    w = Window.partitionBy(*keys).orderBy("_b")
    pieces = (bounds.withColumn("_e", F.date_sub(F.lead("_b").over(w), 1))
              .filter(F.col("_e").isNotNull()))
    cand = pieces.join(h, keys).filter((F.col(start) <= F.col("_b")) & (F.col("_end") >= F.col("_e")))
    wr = Window.partitionBy(*keys, "_b").orderBy(*priority)
    best = cand.withColumn("_r", F.row_number().over(wr)).filter("_r = 1")
    spell_cols = [c for c in hist.columns if c not in (start, end)]
    far = F.lit(FAR_FUTURE).cast("date")
    return best.select(*spell_cols, F.col("_b").alias(start),
                       F.when(F.col("_e") >= far, F.lit(None).cast("date")).otherwise(F.col("_e")).alias(end))


def null_spread(df: DataFrame, keys: list[str], facts: bool = True) -> Column:
    """A further join key: 0, but a number drawn from the row where one of the keys is NULL.

    Such fact rows match nothing; without this they would all be sent to one task.
    """
    missing = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    return F.when(missing, F.pmod(F.xxhash64(*df.columns), F.lit(1 << 20)) + 1 if facts else F.lit(-1)).otherwise(0).cast("long")


def interval_join(facts: DataFrame, hist: DataFrame, on: list[tuple[str, str]], date: str,
                  start: str, end: str, keep: list[str], how: str = "left") -> DataFrame:
    """Attach the history row valid on `date`: start <= date <= end, NULL bounds open.

    `on` pairs fact columns with history columns. The history should have
    non-overlapping spells per key (see resolve_overlaps), so each fact row matches at
    most one spell and the fact table keeps its row count.
    """
    h = hist.select(*[F.col(hc).alias(f"_k{i}") for i, (_, hc) in enumerate(on)],
                    F.col(start).alias("_hs"), F.col(end).alias("_he"), *keep)
    h = h.withColumn("_hn", null_spread(h, [f"_k{i}" for i in range(len(on))], facts=False))
    facts = facts.withColumn("_fn", null_spread(facts, [fc for fc, _ in on]))
    cond = [F.col("_fn") == F.col("_hn")]
    cond += [F.col(fc) == F.col(f"_k{i}") for i, (fc, _) in enumerate(on)]
    cond += [F.col(date) >= F.col("_hs"),
             F.col("_hs").isNotNull(),
             F.col("_he").isNull() | (F.col(date) <= F.col("_he"))]
    out = facts.join(h, reduce(lambda a, b: a & b, cond), how)
    return out.drop(*[f"_k{i}" for i in range(len(on))], "_hs", "_he", "_hn", "_fn")


def asof_join(left: DataFrame, right: DataFrame, keys: list[str], at: str, right_at: str, take: list[str],
              last: Column, until: Column | None = None) -> DataFrame:
    """Attach to each left row the latest right row of its keys at or before its date.

    Both sides are stacked, dealt by keys and month, and the right values run forward in a window. Each
    month begins with the value carried in from before, so a key with a long history or a third of all rows
    is spread over its months, and right rows are copied once a month instead of once a day. Right rows are
    unique per keys and date; `last` is the latest left date. A right row ends at `until` (a date of its own,
    exclusive). Left rows without a match or a key stay, with NULLs.
    """
    rows = left.select(F.struct(*left.columns).alias("_left"), *keys, F.col(at).alias("_at"))
    usable = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in [*keys, "_at"]])
    end = until if until is not None else F.lit(None).cast("date")
    values = right.select(*keys, F.col(right_at).alias("_at"), F.struct(*take, end.alias("_until")).alias("_value")).filter(usable) \
        .withColumn("_month", month_index("_at"))
    monthly = values.groupBy(*keys, "_month").agg(F.max_by("_value", "_at").alias("_value"))
    following = F.lead("_month").over(Window.partitionBy(*keys).orderBy("_month"))
    stop = F.least(F.coalesce(following, month_index(last)), F.coalesce(month_index(F.col("_value._until")), F.lit(1 << 30)))
    carried = monthly.withColumn("_stop", stop).filter(F.col("_stop") > F.col("_month")) \
        .select(*keys, F.lit(None).cast("date").alias("_at"), "_value", F.explode(F.sequence(F.col("_month") + 1, "_stop")).alias("_month"))
    stacked = rows.filter(usable).withColumn("_month", month_index("_at")).unionByName(values.unionByName(carried), allowMissingColumns=True)
    w = Window.partitionBy(*keys, "_month").orderBy(F.asc_nulls_first("_at"), F.col("_left").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = stacked.withColumn("_value", F.last("_value", ignorenulls=True).over(w)).filter(F.col("_left").isNotNull())
    valid = F.col("_value._until").isNull() | (F.col("_at") < F.col("_value._until"))
    found = found.select("_left", F.when(valid, F.col("_value")).alias("_value"))
    return found.unionByName(rows.filter(~usable).select("_left"), allowMissingColumns=True).select("_left.*", *[F.col(f"_value.{c}") for c in take])


def expand_validity(right: DataFrame, keys: list[str], date: str, horizon: Column,
                    until: Column | None = None, out: str = "date") -> DataFrame:
    """One row per key and calendar day on which a right row is the latest one.

    A row at date d covers d .. min(next row's date, until) - 1; the key's last row
    covers d .. horizon, where `until` (exclusive, optional) is a column expression of
    the row itself. This turns an as-of lookup into an equi-join on (key, day), which
    Spark partitions evenly however many fact rows one key has.
    """
    w = Window.partitionBy(*keys).orderBy(date)
    nxt = F.lead(date).over(w)
    last_day_ = F.coalesce(F.date_sub(nxt, 1), horizon)
    if until is not None:
        last_day_ = F.least(last_day_, F.date_sub(until, 1))
    r = right.withColumn("_last", last_day_).filter(F.col("_last") >= F.col(date))
    return (r.withColumn(out, F.explode(F.sequence(F.col(date), F.col("_last"))))
            .drop("_last"))


def replicate_rows(df: DataFrame, n_col: str | Column, out: str = "copy") -> DataFrame:
    """n copies of each row numbered 1..n; none when n < 1 or NULL."""
    n = F.col(n_col) if isinstance(n_col, str) else n_col
    seq = F.when(n >= 1, F.sequence(F.lit(1), n.cast("int")))
    return df.withColumn(out, F.explode(seq))


def coalesce_join(a: DataFrame, b: DataFrame, on: list[str]) -> DataFrame:
    """Full outer join; for columns present on both sides the left value wins."""
    shared = [c for c in a.columns if c in b.columns and c not in on]
    la = a.select(*on, *[F.col(c).alias(f"_a_{c}") if c in shared else F.col(c)
                         for c in a.columns if c not in on])
    lb = b.select(*on, *[F.col(c).alias(f"_b_{c}") if c in shared else F.col(c)
                         for c in b.columns if c not in on])
    j = la.join(lb, on, "full")
    return j.select(*on, *[F.coalesce(f"_a_{c}", f"_b_{c}").alias(c) if c in shared else F.col(c)
                           for c in a.columns if c not in on],
                    *[c for c in b.columns if c not in on and c not in shared])


def filter_by_keys(df: DataFrame, keys_df: DataFrame, on: list[str], keep: bool = True) -> DataFrame:
    """Semi-join (keep rows whose key is listed) or anti-join (drop them)."""
    return df.join(keys_df.select(*on), on, "left_semi" if keep else "left_anti")
