"""US market aggregates: market returns, NYSE size breakpoints, size groups and return cutoffs.

Per-period aggregates are plain groupBy jobs (partial aggregation on the map side);
the lagged weights are computed per security before screening, so a stock that fails
the screen this month still supplies its equity to the next month's weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.dates import month_index
from ..operators.panel import MonthLag
from ..operators.ranks import distributed_rank
from ..operators.stats import adjusted_skewness, exact_percentiles_many, group_percentiles, safe_div, z_rank
from ..session import stored
from ..sources.tables import Sources
from .crsp import crsp_monthly_returns, stored_crsp_daily, stored_crsp_monthly


def _common_screen():
    return F.col("shrcd").between(10, 12) & F.col("exchcd").between(1, 3)


def market_returns_monthly(csm: DataFrame) -> DataFrame:
    """Value- and equal-weighted US market return per month; weights are last month's equity."""
    lag = MonthLag(["permno"])
    m = csm.withColumn("me_lag1", lag.value("me", 1))
    m = m.filter(_common_screen() & F.col("ret").isNotNull() & F.col("me_lag1").isNotNull())
    return (m.groupBy("eom").agg(
        F.count(F.lit(1)).alias("stocks"),
        F.sum("me_lag1").alias("me_lag1"),
        safe_div(F.sum(F.col("me_lag1") * F.col("ret")), F.sum("me_lag1")).alias("mkt_vw"),
        F.avg("ret").alias("mkt_ew"))
        .select(F.lit("USA").alias("excntry"), "eom", "stocks", "me_lag1", "mkt_vw", "mkt_ew"))


def market_returns_daily(csd: DataFrame, max_gap_days: int = 14, thin_share: float = 0.25) -> DataFrame:
    """Daily US market returns weighted by the previous row's equity (at most 14 days old),
    dropping days with fewer than 25% of the month's peak stock count."""
    w = Window.partitionBy("permno").orderBy("date")
    d = (csd.withColumn("_pd", F.lag("date").over(w)).withColumn("_pme", F.lag("me").over(w))
         .withColumn("me_lag1", F.when(F.datediff("date", "_pd") <= max_gap_days, F.col("_pme"))))
    d = d.filter(_common_screen() & F.col("ret").isNotNull() & F.col("me_lag1").isNotNull())
    agg = d.groupBy("date").agg(
        F.count(F.lit(1)).alias("stocks"),
        F.sum("me_lag1").alias("me_lag1"),
        safe_div(F.sum(F.col("me_lag1") * F.col("ret")), F.sum("me_lag1")).alias("mkt_vw"),
        F.avg("ret").alias("mkt_ew"))
    # One row per trading day: a small table, so a month window over it is cheap.
    wm = Window.partitionBy(F.last_day("date"))
    agg = (agg.withColumn("_peak", F.max("stocks").over(wm))
           .filter(F.col("stocks") >= F.lit(thin_share) * F.col("_peak")))
    return agg.select(F.lit("USA").alias("excntry"), "date", "stocks", "me_lag1", "mkt_vw", "mkt_ew")


def nyse_size_cutoffs(csm: DataFrame) -> DataFrame:
    """Per month: count and 1st, 20th, 50th and 80th percentile of NYSE common stocks' equity."""
    s = csm.filter((F.col("exchcd") == 1) & F.col("shrcd").between(10, 12) & F.col("me").isNotNull())
    return group_percentiles(s, ["eom"], "me", [0.01, 0.20, 0.50, 0.80],
                             ["nyse_p1", "nyse_p20", "nyse_p50", "nyse_p80"])


def size_groups(csm: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """mega >= p80, large >= p50, small >= p20, micro >= p1, else nano; NULL without equity.

    The cutoff table has one row per month, so it is broadcast.
    """
    j = csm.join(F.broadcast(cutoffs.drop("n")), "eom", "left")
    me = F.col("me")
    grp = (F.when(me.isNull(), F.lit(None))
           .when(me >= F.col("nyse_p80"), "mega").when(me >= F.col("nyse_p50"), "large")
           .when(me >= F.col("nyse_p20"), "small").when(me >= F.col("nyse_p1"), "micro")
           .otherwise("nano"))
    return j.withColumn("size_grp", grp)


RETURN_CUTOFF_POINTS = [0.001, 0.01, 0.99, 0.999]
RETURN_CUTOFF_SUFFIXES = ["0_1", "1", "99", "99_9"]


def return_cutoffs(csm: DataFrame) -> DataFrame:
    """Exact 0.1, 1, 99, 99.9 percentiles of ret and ret_exc per month for common main-exchange stocks."""
    s = csm.filter(F.col("shrcd").between(10, 12) & (F.col("exch_main") == 1) & F.col("ret_exc").isNotNull())
    out = exact_percentiles_many(s, ["eom"], ["ret", "ret_exc"], RETURN_CUTOFF_POINTS, RETURN_CUTOFF_SUFFIXES,
                                 count_of="ret_exc")
    return out.select("eom", "n", *[f"ret_{x}" for x in RETURN_CUTOFF_SUFFIXES],
                      *[f"ret_exc_{x}" for x in RETURN_CUTOFF_SUFFIXES])


def run_us_market_returns_monthly(spark: SparkSession, base: str) -> DataFrame:
    return market_returns_monthly(stored_crsp_monthly(spark, base))


def run_us_market_returns_daily(spark: SparkSession, base: str) -> DataFrame:
    return market_returns_daily(stored_crsp_daily(spark, base))


def stored_nyse_cutoffs(spark: SparkSession, base: str) -> DataFrame:
    """NYSE size cutoffs, written once per session and source (one row per month)."""
    return stored(spark, "nyse_size_cutoffs", base, lambda: nyse_size_cutoffs(stored_crsp_monthly(spark, base)))


def run_nyse_size_cutoffs(spark: SparkSession, base: str) -> DataFrame:
    return stored_nyse_cutoffs(spark, base)


def run_size_groups(spark: SparkSession, base: str) -> DataFrame:
    csm = stored_crsp_monthly(spark, base)
    return size_groups(csm, stored_nyse_cutoffs(spark, base)).select("permno", "eom", "size_grp")


def run_return_cutoffs_monthly(spark: SparkSession, base: str) -> DataFrame:
    return return_cutoffs(stored_crsp_monthly(spark, base))


def run_winsorize_returns(spark: SparkSession, base: str) -> DataFrame:
    """Monthly returns clipped at the month's 0.1st and 99.9th percentiles."""
    from ..operators.stats import winsorize
    m = crsp_monthly_returns(Sources(spark, base)).select("permno", "eom", "ret")
    return winsorize(m.withColumn("ret_w", F.col("ret")), ["eom"], ["ret_w"], 0.001, 0.999) \
        .select("permno", "eom", "ret", "ret_w")


def run_cross_section_ranks(spark: SparkSession, base: str) -> DataFrame:
    """Rank and z-rank of market equity within each calendar month."""
    m = (Sources(spark, base).crsp_monthly
         .withColumn("me", F.abs("prc") * F.col("shrout") / 1000)
         .withColumn("_m", F.last_day("date")))
    m = distributed_rank(m.select("permno", "date", "me", "_m"), ["_m"], "me")
    months = m.groupBy("_m").agg(F.avg("rank").alias("_mean"), F.stddev_samp("rank").alias("_sd"))
    z = F.when(F.col("_sd") > 0, (F.col("rank") - F.col("_mean")) / F.col("_sd"))
    return m.join(months, "_m").select("permno", "date", "me", F.col("rank").cast("int"), z.alias("z"))


def run_group_return_moments(spark: SparkSession, base: str) -> DataFrame:
    """Cross-sectional mean, sample sd and adjusted skewness of monthly returns per month."""
    m = Sources(spark, base).crsp_monthly.filter(F.col("ret").isNotNull())
    return (m.groupBy(F.last_day("date").alias("month_end"))
            .agg(F.count("ret").alias("n"), F.avg("ret").alias("mean"),
                 F.when(F.count("ret") >= 2, F.stddev_samp("ret")).alias("sd"),
                 adjusted_skewness("ret").alias("skew")))


__all__ = ["market_returns_monthly", "market_returns_daily", "nyse_size_cutoffs", "size_groups",
           "return_cutoffs", "z_rank"]


# ---------------------------------------------------------------- world market returns

WORLD_CUTOFF_COLUMNS = ["ret", "ret_local", "ret_exc"]
# Countries left out of the cutoff sample (hyperinflation returns).
CUTOFF_EXCLUDED_COUNTRIES = ["ZWE"]


def _period(freq: str) -> str:
    return "eom" if freq == "m" else "date"


def world_return_cutoffs(panel: DataFrame, freq: str = "m") -> DataFrame:
    """0.1, 1, 99 and 99.9th percentiles of ret, ret_local and ret_exc per period over
    main-universe rows with an excess return, all countries but the excluded ones."""
    from .world import main_universe
    p = _period(freq)
    s = main_universe(panel).filter(F.col("ret_exc").isNotNull() & ~F.col("excntry").isin(CUTOFF_EXCLUDED_COUNTRIES))
    out = exact_percentiles_many(s, [p], WORLD_CUTOFF_COLUMNS, RETURN_CUTOFF_POINTS, RETURN_CUTOFF_SUFFIXES,
                                 count_of="ret_exc")
    return out.select(p, "n", *[f"{c}_{x}" for c in WORLD_CUTOFF_COLUMNS for x in RETURN_CUTOFF_SUFFIXES])


def world_market_returns(panel: DataFrame, cutoffs: DataFrame, freq: str = "m", max_gap_days: int = 14,
                         thin_share: float = 0.25) -> DataFrame:
    """Value- and equal-weighted market returns per country and period, in local currency,
    USD and excess of the risk-free rate.

    Weights are each security's previous row's market equity, taken before screening.
    Global (non-CRSP) returns are clipped at the period's 0.1/99.9 percentiles first.
    Daily series drop days with under 25% of the country-month's peak stock count.
    """
    from .world import main_universe
    p = _period(freq)
    if freq == "m":
        w = Window.partitionBy("id").orderBy("_mi").rangeBetween(-1, -1)
        d = panel.withColumn("_mi", month_index("eom"))
        d = d.withColumn("me_lag1", F.first("me").over(w)).withColumn("dolvol_lag1", F.first("dolvol").over(w))
        gap_ok = F.col("ret_lag_dif") == 1
    else:
        w = Window.partitionBy("id").orderBy("date")
        recent = F.datediff("date", F.lag("date").over(w)) <= max_gap_days
        d = (panel.withColumn("me_lag1", F.when(recent, F.lag("me").over(w)))
             .withColumn("dolvol_lag1", F.when(recent, F.lag("dolvol").over(w))))
        gap_ok = F.col("ret_lag_dif") <= max_gap_days
    cut = F.broadcast(cutoffs.select(p, *[f"{c}_{x}" for c in WORLD_CUTOFF_COLUMNS for x in ("0_1", "99_9")]))
    d = d.join(cut, p, "left")
    clipped = {}
    for c in WORLD_CUTOFF_COLUMNS:
        lo, hi, x = F.col(f"{c}_0_1"), F.col(f"{c}_99_9"), F.col(c)
        v = F.when(lo.isNotNull() & (x < lo), lo).when(hi.isNotNull() & (x > hi), hi).otherwise(x)
        clipped[c] = F.when(F.col("source_crsp") == 1, x).otherwise(v)
    d = d.withColumns(clipped)
    d = main_universe(d).filter(F.col("me_lag1").isNotNull() & F.col("ret_local").isNotNull() & gap_ok)
    wsum = F.sum("me_lag1")

    def vw(c):
        return safe_div(F.sum(F.col("me_lag1") * F.col(c)), wsum)
    g = d.groupBy("excntry", p).agg(
        F.count(F.lit(1)).alias("stocks"), wsum.alias("me_lag1"), F.sum("dolvol_lag1").alias("dolvol_lag1"),
        vw("ret_local").alias("mkt_vw_lcl"), F.avg("ret_local").alias("mkt_ew_lcl"),
        vw("ret").alias("mkt_vw"), F.avg("ret").alias("mkt_ew"),
        vw("ret_exc").alias("mkt_vw_exc"), F.avg("ret_exc").alias("mkt_ew_exc"))
    if freq == "d":
        wm = Window.partitionBy("excntry", F.last_day("date"))
        g = (g.withColumn("_peak", F.max("stocks").over(wm))
             .filter(F.col("stocks") >= F.lit(thin_share) * F.col("_peak")).drop("_peak"))
    return g


def run_return_cutoffs_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily extreme-return percentiles over the world daily panel."""
    from .world import stored_world_daily
    return world_return_cutoffs(stored_world_daily(spark, base), "d")


def stored_world_market_returns(spark: SparkSession, base: str, freq: str) -> DataFrame:
    from .world import stored_world_daily, stored_world_monthly
    panel = stored_world_monthly(spark, base) if freq == "m" else stored_world_daily(spark, base)
    return stored(spark, f"market_returns_{freq}", base,
                  lambda: world_market_returns(panel, world_return_cutoffs(panel, freq), freq))


def run_market_returns_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Monthly market returns of every country from the world panel."""
    return stored_world_market_returns(spark, base, "m")


def run_market_returns_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily market returns of every country from the world daily panel."""
    return stored_world_market_returns(spark, base, "d")
