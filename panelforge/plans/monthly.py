"""Monthly market characteristics of US securities.

All lags are exact calendar-month lags on the month index (a range frame per
security), so a missing month gives NULL rather than silently reaching back further.
Per-security windows are bounded by a security's listed life, not by the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.dates import month_end, month_index
from ..operators.panel import MonthLag, complete_panel
from ..operators.stats import pos_div, safe_div
from ..sources.tables import Sources
from .crsp import crsp_monthly_returns, stored_crsp_monthly

# (a, b) spans of ret_a_b: compound returns at lags b .. a-1 months.
MOMENTUM_SPANS = [(1, 0), (3, 1), (6, 1), (12, 1), (12, 7), (24, 12), (36, 12), (60, 12)]
# Further spans the full characteristic set uses.
MOMENTUM_SPANS_ALL = [(1, 0), (2, 0), (3, 0), (3, 1), (6, 0), (6, 1), (9, 0), (9, 1), (12, 0), (12, 1),
                      (12, 7), (18, 1), (24, 1), (24, 12), (36, 1), (36, 12), (48, 1), (48, 12),
                      (60, 1), (60, 12), (60, 36)]
# (first year, last year) spans of the seasonality measures.
SEASONALITY_SPANS = [(1, 1), (2, 5)]
SEASONALITY_SPANS_ALL = [(1, 1), (2, 5), (6, 10), (11, 15), (16, 20)]


def momentum(df: DataFrame, spans=MOMENTUM_SPANS, ret: str = "ret", keys=("permno",)) -> DataFrame:
    """ret_a_b = prod(1 + ret at lags b..a-1) - 1, NULL unless every one of those months has a return."""
    lag = MonthLag(list(keys))
    cols = []
    for a, b in spans:
        fr = lag.frame(a - 1, b)
        full = F.count(F.col(ret)).over(fr) == (a - b)
        cols.append(F.when(full, F.product(1 + F.col(ret)).over(fr) - 1).alias(f"ret_{a}_{b}"))
    return df.select("*", *cols)


def seasonality(df: DataFrame, spans=SEASONALITY_SPANS, ret: str = "ret", keys=("permno",)) -> DataFrame:
    """Mean return in the same calendar month (`an`, lags 12y-1) and in the other months (`na`)
    over years a..b; every lag's row must exist, the mean uses the returns present."""
    lag = MonthLag(list(keys))
    r = F.col(ret)
    cols = []
    for a, b in spans:
        an_lags = [12 * y - 1 for y in range(a, b + 1)]
        lo, hi = 12 * b - 1, 12 * (a - 1)
        fr = lag.frame(lo, hi)
        rows_all = F.count(F.lit(1)).over(fr)
        s_all, c_all = F.sum(r).over(fr), F.count(r).over(fr)
        an_exist = [lag.exists(k) for k in an_lags]
        an_vals = [lag.value(r, k) for k in an_lags]
        an_ok = an_exist[0]
        for e in an_exist[1:]:
            an_ok = an_ok & e
        s_an = sum((F.coalesce(v, F.lit(0.0)) for v in an_vals[1:]), F.coalesce(an_vals[0], F.lit(0.0)))
        c_an = sum((v.isNotNull().cast("int") for v in an_vals[1:]), an_vals[0].isNotNull().cast("int"))
        an = F.when(an_ok & (c_an > 0), s_an / c_an)
        # Every other-month lag needs its row; the same-month lags are not required here.
        n_na_lags = lo - hi + 1 - len(an_lags)
        an_rows = sum((e.cast("int") for e in an_exist[1:]), an_exist[0].cast("int"))
        na = F.when((rows_all - an_rows == n_na_lags) & (c_all - c_an > 0),
                    (F.coalesce(s_all, F.lit(0.0)) - s_an) / (c_all - c_an))
        cols += [an.alias(f"seas_{a}_{b}an"), na.alias(f"seas_{a}_{b}na")]
    return df.select("*", *cols)


def implied_dividends(df: DataFrame) -> DataFrame:
    """div_tot = (ret - retx) * previous |prc| * previous cfacshr / cfacshr, using raw returns."""
    w = Window.partitionBy("permno").orderBy("date")
    return df.withColumn("div_tot", safe_div((F.col("ret") - F.col("retx")) * F.abs(F.lag("prc").over(w))
                                             * F.lag("cfacshr").over(w), "cfacshr"))


def _monthly_rows(src: Sources) -> DataFrame:
    return (src.crsp_monthly.withColumn("eom", month_end("date")).withColumn("mi", month_index("date")))


def run_implied_dividends(spark: SparkSession, base: str) -> DataFrame:
    return implied_dividends(Sources(spark, base).crsp_monthly).select("permno", "date", "div_tot")


def run_rolling_dividends_12m(spark: SparkSession, base: str) -> DataFrame:
    """Trailing twelve calendar months' sum and count of implied dividends."""
    d = implied_dividends(_monthly_rows(Sources(spark, base)))
    fr = MonthLag(["permno"]).frame(11, 0)
    n12 = F.count("div_tot").over(fr)
    return d.select("permno", "date", F.when(n12 > 0, F.sum("div_tot").over(fr)).alias("div12"),
                    n12.cast("int").alias("n12"))


def dividend_yield(df: DataFrame, spans=(1, 3, 6, 12)) -> DataFrame:
    """div{k}m_me: dividends paid over the last k months (all months present) over current equity."""
    lag = MonthLag(["permno"])
    paid = F.coalesce(F.col("div_tot") * F.col("shrout") / 1000, F.lit(0.0))
    me = F.abs("prc") * F.col("shrout") / 1000
    cols = []
    for k in spans:
        fr = lag.frame(k - 1, 0)
        full = F.count(F.lit(1)).over(fr) == k
        cols.append(F.when(full, pos_div(F.sum(paid).over(fr), me)).alias(f"div{k}m_me"))
    return df.select("*", *cols)


def run_dividend_yield(spark: SparkSession, base: str) -> DataFrame:
    d = implied_dividends(_monthly_rows(Sources(spark, base)))
    return dividend_yield(d).select("permno", "eom", "div1m_me", "div3m_me", "div6m_me", "div12m_me")


def share_change(df: DataFrame, spans=(1, 3, 6, 12)) -> DataFrame:
    """chcsho_{k}m: growth of split-adjusted shares over k months."""
    lag = MonthLag(["permno"])
    s = F.col("shrout") * F.col("cfacshr")
    return df.select("*", *[(s / F.when(lag.value(s, k) > 0, lag.value(s, k)) - 1).alias(f"chcsho_{k}m")
                            for k in spans])


def run_share_change(spark: SparkSession, base: str) -> DataFrame:
    d = crsp_monthly_returns(Sources(spark, base))
    return share_change(d).select("permno", "eom", "chcsho_1m", "chcsho_3m", "chcsho_6m", "chcsho_12m")


def net_equity_payout(df: DataFrame, spans=(1, 3, 6, 12)) -> DataFrame:
    """eqnpo_{k}m = ln(ri/Lk ri) - ln(me/Lk me), ri the cumulative total-return index."""
    w = Window.partitionBy("permno").orderBy("mi").rowsBetween(Window.unboundedPreceding, 0)
    d = df.withColumn("ri", F.product(1 + F.coalesce(F.col("ret"), F.lit(0.0))).over(w)) \
        .withColumn("_me", F.abs("prc") * F.col("shrout") / 1000)
    lag = MonthLag(["permno"])
    cols = []
    for k in spans:
        ri0, ri1 = F.col("ri"), lag.value("ri", k)
        me0, me1 = F.col("_me"), lag.value("_me", k)
        ok = (ri0 > 0) & (ri1 > 0) & (me0 > 0) & (me1 > 0)
        cols.append(F.when(ok, F.ln(ri0 / ri1) - F.ln(me0 / me1)).alias(f"eqnpo_{k}m"))
    return d.select("*", *cols)


def run_net_equity_payout(spark: SparkSession, base: str) -> DataFrame:
    d = crsp_monthly_returns(Sources(spark, base))
    return net_equity_payout(d).select("permno", "eom", "eqnpo_1m", "eqnpo_3m", "eqnpo_6m", "eqnpo_12m")


def run_momentum_returns(spark: SparkSession, base: str) -> DataFrame:
    d = crsp_monthly_returns(Sources(spark, base))
    return momentum(d).select("permno", "eom", *[f"ret_{a}_{b}" for a, b in MOMENTUM_SPANS])


def run_seasonality_returns(spark: SparkSession, base: str) -> DataFrame:
    d = crsp_monthly_returns(Sources(spark, base))
    return seasonality(d).select("permno", "eom", "seas_1_1an", "seas_1_1na", "seas_2_5an", "seas_2_5na")


def monthly_base_grid(df: DataFrame) -> DataFrame:
    """Gap-free month grid per security with obs_miss and ret_zero flags."""
    g = complete_panel(df.select("permno", "eom", "ret"), ["permno"], "eom", out="_eom", flag="_have")
    return g.select("permno", F.col("_eom").alias("eom"), "mi",
                    (1 - F.col("_have")).cast("int").alias("obs_miss"),
                    F.when(F.col("_have") == 1, (F.coalesce(F.col("ret") == 0, F.lit(False))).cast("int"))
                    .alias("ret_zero"),
                    "ret")


def run_monthly_base_grid(spark: SparkSession, base: str) -> DataFrame:
    d = crsp_monthly_returns(Sources(spark, base))
    return monthly_base_grid(d).drop("mi")


def lead_excess_return(csm: DataFrame) -> DataFrame:
    """ret_exc of the same security in the next calendar month, NULL if that month has no row."""
    w = Window.partitionBy("permno").orderBy(month_index("eom")).rangeBetween(1, 1)
    return csm.withColumn("ret_exc_lead1m", F.first("ret_exc").over(w))


def run_lead_excess_return(spark: SparkSession, base: str) -> DataFrame:
    return lead_excess_return(stored_crsp_monthly(spark, base)).select("permno", "eom", "ret_exc_lead1m")


def firm_age(src: Sources) -> DataFrame:
    """Months since the security's first price row or its firm's first statement less a year."""
    m = _monthly_rows(src)
    first_px = m.groupBy("permno").agg(F.min("date").alias("_fp"))
    first_st = src.raw("comp_annual").groupBy("gvkey").agg(F.add_months(F.min("datadate"), -12).alias("_fs"))
    links = src.ccm_links.select(F.col("lpermno").alias("permno"), "gvkey").distinct()
    st = links.join(first_st, "gvkey").groupBy("permno").agg(F.min("_fs").alias("_fs"))
    j = m.join(first_px, "permno", "left").join(st, "permno", "left")
    start = F.least("_fp", "_fs")
    return j.withColumn("age", (F.col("mi") - month_index(start)).cast("int"))


def run_firm_age(spark: SparkSession, base: str) -> DataFrame:
    return firm_age(Sources(spark, base)).select("permno", "eom", "age")
