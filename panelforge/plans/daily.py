"""Daily market characteristics per security-month.

Daily rows are reduced to one row per security and calendar month (counts, sums,
cross-products, extremes) in a single groupBy, so multi-month windows are range
frames over at most a few hundred monthly rows per security rather than frames
over daily rows. Per-security work is bounded by the security's trading life.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.dates import month_index
from ..operators.joins import filter_by_keys
from ..operators.ranks import distributed_rank
from ..operators.stats import adjusted_skewness, ols_simple, pos_div, safe_div
from ..session import stored
from .crsp import rate_months, stored_crsp_daily
from .us_market import market_returns_daily

MIN_DAYS_21D = 15
MAX_ZERO_DAYS = 10


def with_zero_obs(d: DataFrame) -> DataFrame:
    """zero_obs: days with a zero return in the security's calendar month."""
    w = Window.partitionBy("permno", "eom")
    return d.withColumn("zero_obs", F.sum(F.coalesce(F.col("ret") == 0, F.lit(False)).cast("int")).over(w))


def screened(d: DataFrame) -> DataFrame:
    return d.filter(F.col("ret_exc").isNotNull() & (F.col("zero_obs") < MAX_ZERO_DAYS))


def market_excess_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily US value-weighted market excess return (mkt_vw - monthly rate / 21)."""
    def build():
        from ..sources.tables import Sources
        m = market_returns_daily(stored_crsp_daily(spark, base))
        r = F.broadcast(rate_months(Sources(spark, base).rate_months))
        return (m.join(r, month_index("date") == F.col("_rmi"), "left")
                .select("date", (F.col("mkt_vw") - F.col("_rf") / 21).alias("mktrf"))
                .filter(F.col("mktrf").isNotNull()))
    return stored(spark, "us_market_excess_daily", base, build)


def daily_base(spark: SparkSession, base: str) -> DataFrame:
    return with_zero_obs(stored_crsp_daily(spark, base))


def return_stats_21d(d: DataFrame) -> DataFrame:
    """rvol, rmax1, rmax5, rskew and Amihud illiquidity over screened days (at least 15)."""
    s = screened(d)
    top5 = F.slice(F.sort_array(F.collect_list("ret"), False), 1, 5)
    ami = F.avg(F.when(F.col("dolvol") > 0, F.abs("ret") / F.col("dolvol")))
    g = s.groupBy("permno", "eom").agg(
        F.count(F.lit(1)).alias("_n"),
        F.stddev_samp("ret_exc").alias("rvol_21d"),
        F.max("ret").alias("rmax1_21d"),
        F.aggregate(top5, F.lit(0.0), lambda a, x: a + x).alias("_t5"), F.size(top5).alias("_k5"),
        adjusted_skewness("ret_exc").alias("rskew_21d"),
        (ami * 1e6).alias("ami_21d"))
    return (g.filter(F.col("_n") >= MIN_DAYS_21D)
            .withColumn("rmax5_21d", F.col("_t5") / F.col("_k5")).drop("_n", "_t5", "_k5"))


def run_return_volatility_21d(spark, base):
    return return_stats_21d(daily_base(spark, base)).select("permno", "eom", "rvol_21d")


def run_max_returns_21d(spark, base):
    return return_stats_21d(daily_base(spark, base)).select("permno", "eom", "rmax1_21d", "rmax5_21d")


def run_return_skewness_21d(spark, base):
    return return_stats_21d(daily_base(spark, base)).select("permno", "eom", "rskew_21d")


def run_amihud_21d(spark, base):
    return return_stats_21d(daily_base(spark, base)).select("permno", "eom", "ami_21d")


def volume_stats_21d(d: DataFrame) -> DataFrame:
    """Turnover, dollar volume and zero-trade measures over all days of the month (unscreened)."""
    has_tv = F.col("vol").isNotNull() & F.col("shrout").isNotNull()
    tv = F.when(has_tv, F.col("vol") / (F.col("shrout") * 1000))
    g = d.groupBy("permno", "eom").agg(
        F.count(tv).alias("_ntv"), F.avg(tv).alias("_tv"), F.stddev_samp(tv).alias("_tvsd"),
        F.avg(F.when(has_tv, (F.col("vol") == 0).cast("double"))).alias("_zero"),
        F.count("dolvol").alias("_ndv"), F.avg("dolvol").alias("_dv"), F.stddev_samp("dolvol").alias("_dvsd"))
    ok_tv = F.col("_ntv") >= MIN_DAYS_21D
    ok_dv = F.col("_ndv") >= MIN_DAYS_21D
    out = g.select(
        "permno", "eom",
        F.when(ok_tv, F.col("_tv")).alias("turnover_21d"),
        F.when(ok_tv, F.try_divide(F.col("_tvsd"), F.when(F.col("_tv") != 0, F.col("_tv")))).alias("turnover_var_21d"),
        F.when(ok_tv, F.col("_zero")).alias("_zero"),
        F.when(ok_dv, F.col("_dv")).alias("dolvol_21d"),
        F.when(ok_dv, F.try_divide(F.col("_dvsd"), F.when(F.col("_dv") != 0, F.col("_dv")))).alias("dolvol_var_21d"))
    return out


def zero_trades_21d(volumes: DataFrame) -> DataFrame:
    """Share of days without trades, times 21; ties go by the rank of turnover among all securities of the month."""
    return distributed_rank(volumes, ["eom"], "turnover_21d", "_rank", "_nr", desc=True) \
        .withColumn("zero_trades_21d", 21 * F.col("_zero") + F.col("_rank") / F.col("_nr"))


def run_share_turnover_21d(spark, base):
    return volume_stats_21d(daily_base(spark, base)).filter(F.col("turnover_21d").isNotNull()) \
        .select("permno", "eom", "turnover_21d", "turnover_var_21d")


def run_dollar_volume_21d(spark, base):
    return volume_stats_21d(daily_base(spark, base)).filter(F.col("dolvol_21d").isNotNull()) \
        .select("permno", "eom", "dolvol_21d", "dolvol_var_21d")


def run_zero_trades_21d(spark, base):
    return zero_trades_21d(volume_stats_21d(daily_base(spark, base))).filter(F.col("zero_trades_21d").isNotNull()) \
        .select("permno", "eom", "zero_trades_21d")


def capm_21d(d: DataFrame, mkt: DataFrame) -> DataFrame:
    """Monthly CAPM beta and idiosyncratic volatility from screened days with a market return."""
    return capm_by_month(screened(d).join(mkt, "date"))


def capm_by_month(s: DataFrame) -> DataFrame:
    """The same from days that already carry the market's excess return as `mktrf`."""
    slope, _, sse, n = ols_simple("ret_exc", "mktrf")
    g = s.groupBy("permno", "eom").agg(slope.alias("beta_21d"), sse.alias("_sse"), n.alias("_n"))
    return (g.filter(F.col("_n") >= MIN_DAYS_21D)
            .withColumn("ivol_capm_21d", F.sqrt(F.col("_sse") / (F.col("_n") - 2))).drop("_sse", "_n"))


def run_daily_capm_beta_21d(spark, base):
    return capm_21d(daily_base(spark, base), market_excess_daily(spark, base))


def high_low_spread(d: DataFrame, min_pairs: int = 10, key: str = "permno") -> DataFrame:
    """Corwin-Schultz spread and high-low volatility per month, from consecutive valid days."""
    v = d.filter((F.col("prc_low") > 0) & (F.col("prc_high") > F.col("prc_low")) & F.col("ret").isNotNull())
    w = Window.partitionBy(key).orderBy("date")
    v = (v.withColumn("_c0", F.lag("prc").over(w)).withColumn("_h0", F.lag("prc_high").over(w))
         .withColumn("_l0", F.lag("prc_low").over(w)).filter(F.col("_c0").isNotNull()))
    h, lo, c = F.col("prc_high"), F.col("prc_low"), F.col("_c0")
    down = c < lo
    up = c > h
    h1 = F.when(down, h - (lo - c)).when(up, c).otherwise(h)
    l1 = F.when(down, c).when(up, lo + (c - h)).otherwise(lo)
    v = v.withColumn("_h1", h1).withColumn("_l1", l1)
    beta = F.pow(F.ln(F.col("_h0") / F.col("_l0")), 2) + F.pow(F.ln(F.col("_h1") / F.col("_l1")), 2)
    gamma = F.pow(F.ln(F.greatest("_h0", "_h1") / F.least("_l0", "_l1")), 2)
    k = 3 - 2 * math.sqrt(2)
    k2 = math.sqrt(8 / math.pi)
    v = v.withColumn("_b", beta).withColumn("_g", gamma)
    alpha = (F.sqrt(2 * F.col("_b")) - F.sqrt("_b")) / k - F.sqrt(F.col("_g") / k)
    spread = F.greatest(F.lit(0.0), 2 * (F.exp(alpha) - 1) / (1 + F.exp(alpha)))
    sigma = F.greatest(F.lit(0.0), (F.sqrt(F.col("_b") / 2) - F.sqrt("_b")) / (k2 * k)
                       + F.sqrt(F.col("_g") / (k2 * k2 * k)))
    g = v.groupBy(key, "eom").agg(F.count(F.lit(1)).alias("_n"), F.avg(spread).alias("bidaskhl_21d"),
                                  F.avg(sigma).alias("rvolhl_21d"))
    return g.filter(F.col("_n") > min_pairs).drop("_n")


MAX_HIGH_LOW_RATIO = 8.0


def clean_high_low(d: DataFrame, key: str = "id", max_ratio: float = MAX_HIGH_LOW_RATIO) -> DataFrame:
    """Split-adjusted daily ranges fit for the high-low estimators.

    Prices are divided by the split factor. A day's range is void on quote-only days, flat
    or non-positive ranges and zero-volume days; a void day reuses the security's last good
    range, shifted by the least amount that puts the close inside it. A range whose high is
    more than `max_ratio` times its low is void. The carried range comes from a running
    window per security (its own history only).
    """
    adj = F.col("adjfct")
    p = d.withColumns({"prc": F.col("prc") / adj, "_h": F.col("prc_high") / adj, "_l": F.col("prc_low") / adj})
    good = ((F.coalesce(F.col("bidask"), F.lit(0)) == 0) & (F.col("_l") > 0) & (F.col("_h") > F.col("_l"))
            & (F.coalesce(F.col("tvol"), F.lit(1.0)) != 0))
    p = p.withColumn("_good", F.when(good, F.struct(F.col("_h").alias("h"), F.col("_l").alias("l"))))
    w = Window.partitionBy(key).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    last = F.last("_good", ignorenulls=True).over(w)
    p = p.withColumn("_carry", F.when(F.col("_good").isNull(), last))
    c, ch, cl = F.col("prc"), F.col("_carry.h"), F.col("_carry.l")
    shift = F.when(c > ch, c - ch).when(c < cl, c - cl).otherwise(F.lit(0.0))
    h = F.coalesce(F.col("_good.h"), ch + shift)
    lo = F.coalesce(F.col("_good.l"), cl + shift)
    ok = (lo > 0) & (h / lo <= max_ratio)
    return p.withColumns({"prc_high": F.when(ok, h), "prc_low": F.when(ok, lo)}).drop("_h", "_l", "_good", "_carry")


def run_high_low_spread_world_21d(spark: SparkSession, base: str) -> DataFrame:
    """Corwin-Schultz spread and high-low volatility of every security in the world daily panel,
    on cleaned ranges of days when its country has a market return."""
    from .us_market import stored_world_market_returns
    from .world import stored_world_daily
    open_days = stored_world_market_returns(spark, base, "d").filter("mkt_vw_exc IS NOT NULL").select("excntry", "date")
    d = filter_by_keys(stored_world_daily(spark, base), open_days, ["excntry", "date"]) \
        .select("id", "date", "eom", "prc", "prc_high", "prc_low", "adjfct", "bidask", "tvol", "ret")
    return high_low_spread(clean_high_low(d), key="id")


def run_high_low_spread_21d(spark, base):
    return high_low_spread(stored_crsp_daily(spark, base))


def price_to_high(d: DataFrame, months: int = 12, min_days: int = 120) -> DataFrame:
    """Last split-adjusted price over the highest in the trailing `months` calendar months."""
    v = d.filter(F.col("prc").isNotNull() & (F.col("zero_obs") < MAX_ZERO_DAYS)) \
        .withColumn("_pa", safe_div("prc", "cfacshr"))
    m = v.groupBy("permno", "eom").agg(F.count("_pa").alias("_n"), F.max("_pa").alias("_mx"),
                                       F.max_by(F.struct(F.col("date").alias("d"), F.col("_pa").alias("p")),
                                                "date").alias("_last"))
    w = Window.partitionBy("permno").orderBy(month_index("eom")).rangeBetween(-(months - 1), 0)
    m = m.select("permno", "eom", F.sum("_n").over(w).alias("_nw"), F.max("_mx").over(w).alias("_mxw"),
                 F.max("_last").over(w).alias("_lw"))
    return m.filter(F.col("_nw") >= min_days).select(
        "permno", "eom", pos_div(F.col("_lw.p"), F.col("_mxw")).alias("prc_highprc_252d"))


def run_price_to_high_252d(spark, base):
    return price_to_high(daily_base(spark, base))
