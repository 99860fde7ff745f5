"""Group statistics: exact percentiles, moments, regressions, ranks and winsorizing.

Everything is a native aggregate or window expression. Regressions with several
regressors are solved from aggregated cross-products, so a group never has to be
collected into one Python call.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import written


def c_(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def safe_div(a, b) -> Column:
    """a / b, NULL when b is 0 or NULL (never an error or infinity)."""
    return F.try_divide(c_(a), F.when(c_(b) != 0, c_(b)))


def pos_div(a, b) -> Column:
    """a / b when b > 0, else NULL."""
    return F.try_divide(c_(a), F.when(c_(b) > 0, c_(b)))


def group_percentiles(df: DataFrame, by: list[str], col: str, ps: list[float], names: list[str],
                      count_as: str | None = "n", approx: bool = False) -> DataFrame:
    """Exact linearly interpolated percentiles of `col` per group (approx=True for sketches)."""
    x = F.col(col)
    if not approx:
        return exact_percentiles(df, by, col, ps, names, count_as)
    arr = F.percentile_approx(x, ps, 10000)
    aggs = [arr.alias("_p")]
    if count_as:
        aggs.append(F.count(x).alias(count_as))
    out = df.filter(x.isNotNull()).groupBy(*by).agg(*aggs)
    return out.select(*by, *([count_as] if count_as else []),
                      *[F.col("_p")[i].alias(nm) for i, nm in enumerate(names)])


def adjusted_skewness(x) -> Column:
    """Adjusted sample skewness n/((n-1)(n-2)) * sum(((x-mean)/sd)^3); NULL if n < 3 or sd = 0."""
    x = c_(x)
    n = F.count(x)
    sd = F.stddev_samp(x)
    return F.when((n >= 3) & (sd > 0), F.skewness(x) * F.sqrt(n * (n - 1)) / (n - 2))


def ols_simple(y, x):
    """(slope, intercept, sse, n) aggregates of a one-regressor OLS with intercept."""
    y, x = c_(y), c_(x)
    sxx, syy, sxy = F.regr_sxx(y, x), F.regr_syy(y, x), F.regr_sxy(y, x)
    slope = F.when(sxx > 0, sxy / sxx)
    intercept = F.when(sxx > 0, F.regr_intercept(y, x))
    sse = F.when(sxx > 0, F.greatest(syy - sxy * sxy / sxx, F.lit(0.0)))
    return slope, intercept, sse, F.regr_count(y, x)


def solve_normal_equations(sxx: list[list[Column]], sxy: list[Column], tol: float = 1e-12) -> list[Column]:
    """Solve S b = s for a small symmetric system by Gaussian elimination on columns.

    `sxx[i][j]` and `sxy[i]` are column expressions (centred cross-products). Returns
    the coefficient expressions; a (near-)singular pivot makes all of them NULL.
    """
    k = len(sxy)
    a = [[sxx[i][j] for j in range(k)] + [sxy[i]] for i in range(k)]
    scale = [F.abs(sxx[i][i]) for i in range(k)]
    ok = F.lit(True)
    for p in range(k):
        piv = a[p][p]
        ok = ok & (F.abs(piv) > F.lit(tol) * (scale[p] + F.lit(1e-300)))
        safe = F.when(F.abs(piv) > 0, piv)
        for r in range(p + 1, k):
            f = a[r][p] / safe
            a[r] = [a[r][j] - f * a[p][j] for j in range(k + 1)]
    b: list[Column] = [None] * k
    for i in reversed(range(k)):
        acc = a[i][k]
        for j in range(i + 1, k):
            acc = acc - a[i][j] * b[j]
        b[i] = acc / F.when(F.abs(a[i][i]) > 0, a[i][i])
    return [F.when(ok, bi) for bi in b]


def cross_rank(by: list[str], col: str | Column, desc: bool = False) -> tuple[Column, Column]:
    """(rank, n): rank within the group, ties share the lowest rank, NULL unranked; n counts ranked rows."""
    x = c_(col)
    order = x.desc_nulls_last() if desc else x.asc_nulls_last()
    w = Window.partitionBy(*by)
    rank = F.when(x.isNotNull(), F.rank().over(w.orderBy(order)))
    return rank, F.count(x).over(w)


def z_rank(by: list[str], col: str | Column, desc: bool = False, min_obs: int = 2) -> Column:
    """(rank - mean rank) / sd of ranks within the group; NULL with fewer than min_obs ranks or sd 0."""
    rank, n = cross_rank(by, col, desc)
    return _standardize(by, rank, n, min_obs)


def _standardize(by, value: Column, n: Column, min_obs: int) -> Column:
    w = Window.partitionBy(*by)
    mean, sd = F.avg(value).over(w), F.stddev_samp(value).over(w)
    return F.when((n >= min_obs) & (sd > 0), (value - mean) / sd)


def winsorize(df: DataFrame, by: list[str], cols: list[str], lo: float = 0.001, hi: float = 0.999,
              trim: bool = False, suffix: str = "") -> DataFrame:
    """Clip each column to its group's exact lo/hi percentiles (or NULL outliers when trim).

    The bounds are one small row per group (see exact_percentiles), joined back on the
    group key. NULL values and NULL bounds pass through unchanged.
    """
    bounds = exact_percentiles_many(df, by, cols, [lo, hi], ["lo", "hi"])
    bounds = bounds.select(*by, *[F.col(f"{c}_{s}").alias(f"_{s}_{c}") for c in cols for s in ("lo", "hi")])
    j = df.join(bounds, by, "left")
    out = []
    for c in cols:
        x, l, h = F.col(c), F.col(f"_lo_{c}"), F.col(f"_hi_{c}")
        if trim:
            v = F.when((l.isNotNull() & (x < l)) | (h.isNotNull() & (x > h)), F.lit(None)).otherwise(x)
        else:
            v = F.when(l.isNotNull() & (x < l), l).when(h.isNotNull() & (x > h), h).otherwise(x)
        out.append(v.alias(c + suffix))
    keep = [c for c in df.columns if suffix or c not in cols]
    return j.select(*keep, *out)


#: Rows of a group that one task may sort.
SORTED_AT_ONCE = 1 << 20


def exact_percentiles(df: DataFrame, by: list[str], col: str, ps: list[float], names: list[str],
                      count_as: str | None = "n", accuracy: int = 10000, at_once: int = SORTED_AT_ONCE) -> DataFrame:
    """Exact, linearly interpolated percentiles per group without gathering a large group in one task.

    The value at 0-based rank h = (n-1)p is interpolated between the values at floor(h)
    and floor(h)+1, as `percentile` does. Groups of up to `at_once` rows are sorted, each value once
    for all percentiles; larger ones are narrowed down first (see _bracketed_percentiles).
    """
    x = F.col(col)
    d = df.filter(x.isNotNull()).select(*by, x.cast("double").alias("_x"))
    sizes = written(d.groupBy(*by).agg(F.count(F.lit(1)).alias("_n")), "group-sizes")
    h = [(F.col("_n") - 1) * F.lit(float(p)) for p in ps]
    low = [F.floor(v).cast("long") for v in h]
    high = [F.least(v + 1, F.col("_n") - 1) for v in low]
    ranked = d.join(F.broadcast(sizes.filter(F.col("_n") <= at_once)), by) \
        .withColumn("_k", F.row_number().over(Window.partitionBy(*by).orderBy("_x")) - 1)
    value = F.when(~F.isnan("_x"), F.col("_x"))
    picked = ranked.filter(F.col("_k").isin(*low, *high)).groupBy(*by).agg(
        F.max("_n").alias("_n"), *[F.max(F.when(F.col("_k") == k, value)).alias(f"_{side}{i}")
                                   for side, ks in (("a", low), ("b", high)) for i, k in enumerate(ks)])
    count = [F.col("_n").alias(count_as)] if count_as else []
    out = picked.select(*by, *count, *[(F.col(f"_a{i}") + (v - F.floor(v)) * (F.col(f"_b{i}") - F.col(f"_a{i}"))).alias(nm)
                                       for i, (v, nm) in enumerate(zip(h, names))])
    large = sizes.filter(F.col("_n") > at_once)
    if large.isEmpty():
        return out
    return out.unionByName(_bracketed_percentiles(d.join(F.broadcast(large.select(*by)), by), by, ps, names, count_as, accuracy))


def _bracketed_percentiles(d: DataFrame, by: list[str], ps: list[float], names: list[str], count_as: str | None,
                           accuracy: int) -> DataFrame:
    """Percentiles of `_x` in large groups.

    A quantile sketch (rank error at most n/accuracy) first brackets the wanted ranks
    per group; then only the rows inside the bracket are reduced to (value, count) pairs and ranked, starting from the exact count of rows
    below the bracket. The bracket holds about 4n/accuracy rank positions, and ties
    collapse into one pair, so even a group holding a third of the data contributes a
    small table. Groups with fewer than 4*accuracy rows are ranked whole (as pairs).
    """
    eps = 2.0 / accuracy
    qs = sorted({min(1.0, max(0.0, p + s * eps)) for p in ps for s in (-1, 1)})
    stats = d.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"), F.percentile_approx("_x", qs, accuracy).alias("_q"))
    small = F.col("_n") < 4 * accuracy
    ninf, pinf = F.lit(float("-inf")), F.lit(float("inf"))
    bounds = []
    for i, p in enumerate(ps):
        lo = F.col("_q")[qs.index(min(1.0, max(0.0, p - eps)))]
        hi = F.col("_q")[qs.index(min(1.0, max(0.0, p + eps)))]
        bounds += [F.when(small, ninf).otherwise(lo).alias(f"_lo{i}"), F.when(small, pinf).otherwise(hi).alias(f"_hi{i}")]
    stats = stats.select(*by, "_n", *bounds)
    j = d.join(F.broadcast(stats), by)  # one row per group: periods, countries or columns
    below = j.groupBy(*by).agg(*[F.sum((F.col("_x") < F.col(f"_lo{i}")).cast("long")).alias(f"_c{i}")
                                 for i in range(len(ps))])
    hits = F.array(*[F.when((F.col("_x") >= F.col(f"_lo{i}")) & (F.col("_x") <= F.col(f"_hi{i}")), F.lit(i))
                     for i in range(len(ps))])
    pairs = (j.select(*by, "_x", F.explode(F.filter(hits, lambda v: v.isNotNull())).alias("_i"))
             .groupBy(*by, "_i", "_x").agg(F.count(F.lit(1)).alias("_cnt")))
    w = Window.partitionBy(*by, "_i").orderBy("_x").rowsBetween(Window.unboundedPreceding, 0)
    pairs = pairs.withColumn("_cum", F.sum("_cnt").over(w))
    meta = stats.select(*by, "_n").join(below, by)
    rows = []
    for i, p in enumerate(ps):
        h = (F.col("_n") - 1) * F.lit(float(p))
        rows.append(meta.select(*by, "_n", F.lit(i).alias("_i"), F.col(f"_c{i}").alias("_c"),
                                F.floor(h).cast("long").alias("_k0"),
                                F.least(F.floor(h).cast("long") + 1, F.col("_n") - 1).alias("_k1"),
                                (h - F.floor(h)).alias("_f")))
    targets = rows[0]
    for r in rows[1:]:
        targets = targets.unionByName(r)
    t = pairs.join(targets, by + ["_i"])
    first = F.col("_c") + F.col("_cum") - F.col("_cnt")
    last = F.col("_c") + F.col("_cum") - 1
    picked = t.groupBy(*by, "_i", "_n", "_f").agg(
        F.max(F.when((first <= F.col("_k0")) & (F.col("_k0") <= last), F.col("_x"))).alias("_v0"),
        F.max(F.when((first <= F.col("_k1")) & (F.col("_k1") <= last), F.col("_x"))).alias("_v1"))
    val = F.col("_v0") + F.col("_f") * (F.col("_v1") - F.col("_v0"))
    wide = picked.groupBy(*by, "_n").pivot("_i", list(range(len(ps)))).agg(F.first(val))
    out = [F.col(str(i)).alias(nm) for i, nm in enumerate(names)]
    if count_as:
        return wide.select(*by, F.col("_n").alias(count_as), *out)
    return wide.select(*by, *out)


def exact_percentiles_many(df: DataFrame, by: list[str], cols: list[str], ps: list[float],
                           suffixes: list[str], count_of: str | None = None, count_as: str = "n",
                           counts: bool = False) -> DataFrame:
    """exact_percentiles for several columns in one pass: the columns are stacked into
    (group, column name, value) rows, ranked together, and spread back to `<col>_<suffix>`.
    With `count_of`, the number of non-NULL values of that column is returned as `count_as`;
    with `counts`, every column's count is returned as `<col>_n`."""
    long = df.select(*by, F.explode(F.array(*[F.struct(F.lit(c).alias("_var"), F.col(c).cast("double").alias("_v"))
                                              for c in cols])).alias("_s")).select(*by, "_s._var", "_s._v")
    names = [f"_p{i}" for i in range(len(ps))]
    pct = exact_percentiles(long, by + ["_var"], "_v", ps, names, count_as="_n")
    aggs = [F.first(F.when(F.col("_var") == c, F.col(nm)), ignorenulls=True).alias(f"{c}_{sfx}")
            for c in cols for nm, sfx in zip(names, suffixes)]
    if count_of:
        aggs.append(F.first(F.when(F.col("_var") == count_of, F.col("_n")), ignorenulls=True).alias(count_as))
    if counts:
        aggs += [F.first(F.when(F.col("_var") == c, F.col("_n")), ignorenulls=True).alias(f"{c}_n") for c in cols]
    return pct.groupBy(*by).agg(*aggs)
