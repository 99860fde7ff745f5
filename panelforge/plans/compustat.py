"""Global (Compustat) security files: returns from the total-return index, delistings,
reported shares, exchanges, and the daily and monthly security panels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window, WindowSpec

from ..functions.dates import month_end, month_index, period_gap, shift_date
from ..functions.ids import comp_security_id
from ..operators.panel import dedup_first
from ..operators.stats import safe_div
from ..session import stored
from ..sources.tables import Sources, dealt, drop_repeats
from .crsp import dealer_volume, excess_returns
from .fx import stored_fx, with_fx

# Exchanges never treated as main exchanges (over-the-counter, grey and similar venues).
SPECIAL_EXCHANGES = [0, 1, 2, 3, 4, 15, 16, 17, 18, 21, 13, 19, 20, 127, 150, 157, 229, 263, 269, 281, 283,
                     290, 320, 326, 341, 342, 347, 348, 349, 352]
# Price status codes of usable closes.
VALID_PRCSTD = [3, 4, 10]
# Delisting reasons treated as failures, and the return compounded into the last day.
FAILURE_REASONS = ["02", "03"]
FAILURE_RETURN = -0.3

# Dated primary issues per market, and the company header column with the latest one.
PRIMARY_MARKETS = {"PRIHISTUSA": "priusa", "PRIHISTCAN": "prican", "PRIHISTROW": "prirow"}


#: What is kept of a day's price row beside its returns.
INDEX_RETURNS = ["gvkey", "iid", "datadate", "curcdd", "ri", "ri_local", "ret", "ret_local", "ret_lag_dif"]


#: Columns of the stored daily file that only later panels read.
FOR_PANELS = ["trfd", "failed", "me_company", "volume", "turnover", "has_returns"]


def has_index() -> Column:
    """Rows with a usable close, which alone make up the total-return index."""
    return F.col("prccd").isNotNull() & F.col("curcdd").isNotNull() & F.col("prcstd").isin(VALID_PRCSTD)


def with_returns(prices: DataFrame, w: WindowSpec) -> DataFrame:
    """Add index levels, USD and local returns, and the gap to the previous price, in the order of `w`; rows have `fx`."""
    p = prices.withColumn("ri_local", safe_div(safe_div("prccd", F.coalesce("qunit", F.lit(1.0))), "ajexdi") * F.col("trfd")) \
        .withColumn("ri", F.col("ri_local") * F.col("fx"))
    ret = safe_div("ri", F.lag("ri").over(w)) - 1
    ret_local = F.when(F.col("curcdd") != F.lag("curcdd").over(w), ret) \
        .otherwise(safe_div("ri_local", F.lag("ri_local").over(w)) - 1)
    return p.withColumns({"ret": ret, "ret_local": ret_local,
                          "ret_lag_dif": period_gap(F.lag("datadate").over(w), "datadate").cast("int")})


def index_returns(prices: DataFrame, fx: DataFrame) -> DataFrame:
    """Daily USD and local returns from the total-return index, and the gap to the previous price."""
    return with_returns(with_fx(prices.filter(has_index()), fx, "curcdd", "datadate"), Window.partitionBy("gvkey", "iid").orderBy("datadate"))


def stored_index_returns(spark: SparkSession, base: str) -> DataFrame:
    """Index levels and returns of every issue. Prices are dealt by issue once, for repeated rows and returns alike."""
    def build():
        prices = drop_repeats(dealt(Sources(spark, base).raw("comp_daily"), "gvkey", "iid"), "comp_daily")
        return index_returns(prices, stored_fx(spark, base)).select(*INDEX_RETURNS)
    return stored(spark, "comp_index_returns_full", base, build)


def run_comp_index_returns(spark: SparkSession, base: str) -> DataFrame:
    r = stored_index_returns(spark, base)
    return r.select("gvkey", "iid", "datadate", "ret", "ret_local", "ret_lag_dif")


def delisting_series(rets: DataFrame, securities: DataFrame) -> DataFrame:
    """End inactive issues' series at their last non-zero local return; compound -30% for failures.

    `failed` marks the day that takes the loss.

    The last date is one aggregate per issue, joined back, rather than a window over
    the issue's whole history.
    """
    sec = securities.select("gvkey", "iid", "secstat", "dlrsni").dropDuplicates(["gvkey", "iid"])
    last = (rets.filter(F.col("ret_local").isNotNull() & (F.col("ret_local") != 0))
            .groupBy("gvkey", "iid").agg(F.max("datadate").alias("_last")))
    j = rets.join(sec, ["gvkey", "iid"], "left").join(last, ["gvkey", "iid"], "left")
    inactive = F.coalesce(F.col("secstat") == "I", F.lit(False))
    j = j.filter(~inactive | (F.col("datadate") <= F.col("_last")))
    hit = inactive & (F.col("datadate") == F.col("_last")) & F.col("dlrsni").isin(FAILURE_REASONS)
    f = F.lit(1 + FAILURE_RETURN)
    return j.withColumns({"ret": F.when(hit, (1 + F.col("ret")) * f - 1).otherwise(F.col("ret")),
                          "ret_local": F.when(hit, (1 + F.col("ret_local")) * f - 1).otherwise(F.col("ret_local")),
                          "failed": F.coalesce(hit, F.lit(False))}
                         ).drop("_last")


def run_comp_delisting_series(spark: SparkSession, base: str) -> DataFrame:
    src = Sources(spark, base)
    d = delisting_series(stored_index_returns(spark, base), src.comp_securities)
    return d.select("gvkey", "iid", "datadate", "ret", "ret_local")


def share_reports(src: Sources) -> DataFrame:
    """Reported shares (millions) and split factors from domestic consolidated filings;
    on one date the quarterly report wins over the annual."""
    flt = ((F.col("indfmt") == "INDL") & (F.col("datafmt") == "STD") & (F.col("popsrc") == "D")
           & (F.col("consol") == "C"))
    a = src.comp_annual.filter(flt).select("gvkey", "datadate", F.col("csho").alias("csho_fund"),
                                           F.col("ajex").alias("ajex_fund"), F.lit(1).alias("_pri"))
    q = src.comp_quarterly.filter(flt).select("gvkey", "datadate", F.col("cshoq").alias("csho_fund"),
                                              F.col("ajexq").alias("ajex_fund"), F.lit(0).alias("_pri"))
    both = a.unionByName(q)
    return dedup_first(both, ["gvkey", "datadate"],
                       [F.col("_pri"), F.col("csho_fund").desc_nulls_last(), F.col("ajex_fund").desc_nulls_last()]
                       ).drop("_pri")


def with_firm_shares(df: DataFrame, src: Sources) -> DataFrame:
    """Add the latest share report (`csho_fund`, `ajex_fund`) at each row's `datadate`, for up to the month end 12 months on.

    A firm's few reports travel as one array, so rows that are dealt by firm stay where they are.
    """
    until = shift_date("datadate", 12, align="end")
    reports = share_reports(src).groupBy("gvkey").agg(
        F.sort_array(F.collect_list(F.struct("datadate", until.alias("until"), "csho_fund", "ajex_fund"))).alias("_reports"))
    j = df.join(reports, "gvkey", "left")
    j = j.withColumn("_report", F.try_element_at(F.filter("_reports", lambda r: r.datadate <= F.col("datadate")), F.lit(-1)))
    valid = F.col("datadate") < F.col("_report.until")
    return j.withColumns({c: F.when(valid, F.col(f"_report.{c}")) for c in ("csho_fund", "ajex_fund")}).drop("_reports", "_report")


def run_firm_shares_asof(spark: SparkSession, base: str) -> DataFrame:
    src = Sources(spark, base)
    days = src.comp_daily.select("gvkey", "datadate").distinct()
    return with_firm_shares(days, src) \
        .select("gvkey", "datadate", "csho_fund", "ajex_fund")


def classify_exchanges(securities: DataFrame) -> DataFrame:
    """Country of each exchange, 'multi_national' if it lists several, and the main-exchange flag."""
    g = securities.groupBy("exchg").agg(F.countDistinct("excntry").alias("_n"), F.min("excntry").alias("_c"))
    multi = F.col("_n") > 1
    return g.select("exchg", F.when(multi, F.lit("multi_national")).otherwise(F.col("_c")).alias("excntry"),
                    F.when(multi | F.col("exchg").isin(SPECIAL_EXCHANGES), 0).otherwise(1).alias("exch_main"))


def run_classify_exchanges(spark: SparkSession, base: str) -> DataFrame:
    return classify_exchanges(Sources(spark, base).comp_securities)


def primary_issue(rows: DataFrame, history: DataFrame, company: DataFrame) -> DataFrame:
    """Rows with `primary_sec`: 1 if the issue is its firm's primary one in any market on `datadate`.

    A market's dated history decides; the company header only where no spell covers the date.
    A firm's few spells travel as one array, so no row is multiplied.
    """
    spells = history.groupBy("gvkey").agg(F.collect_set(F.struct("item", "itemvalue", "effdate", "thrudate")).alias("_spells"))
    j = rows.join(spells, "gvkey", "left").join(company.select("gvkey", *PRIMARY_MARKETS.values()), "gvkey", "left")
    day = F.col("datadate")
    now = F.filter("_spells", lambda s: (s.effdate <= day) & (s.thrudate.isNull() | (s.thrudate >= day)))
    j = j.withColumn("_now", F.coalesce(now, F.array().cast("array<struct<item:string,itemvalue:string,effdate:date,thrudate:date>>")))
    hit = F.exists("_now", lambda s: s.itemvalue == F.col("iid"))
    for item, header in PRIMARY_MARKETS.items():
        dated = F.array_contains(F.transform("_now", lambda s: s["item"]), item)
        hit = hit | (~dated & F.coalesce(F.col(header) == F.col("iid"), F.lit(False)))
    return j.withColumn("primary_sec", F.coalesce(hit, F.lit(False)).cast("int")).drop("_spells", "_now", *PRIMARY_MARKETS.values())


def issue_days(spark: SparkSession, base: str) -> DataFrame:
    """Every global price row with its share report, `fx`, returns after delisting losses (see delisting_series), the
    issue's country and status, and `_end`, the last day of its returns.

    Rows are dealt by firm once. Windows and small per-firm arrays do the rest, so no step moves the price file again.
    """
    src = Sources(spark, base)
    p = with_firm_shares(drop_repeats(dealt(src.raw("comp_daily"), "gvkey"), "comp_daily"), src)
    issues = src.comp_securities.groupBy("gvkey").agg(F.collect_list(F.struct("iid", "excntry", "secstat", "dlrsni")).alias("_issues"))
    p = p.join(issues, "gvkey", "left") \
        .withColumn("_issue", F.try_element_at(F.filter("_issues", lambda s: s.iid == F.col("iid")), F.lit(1)))
    p = p.select("*", "_issue.excntry", "_issue.secstat", "_issue.dlrsni").drop("_issues", "_issue")
    p = with_fx(p, stored_fx(spark, base), "curcdd", "datadate").withColumn("_used", F.coalesce(has_index(), F.lit(False)))
    p = with_returns(p, Window.partitionBy("gvkey", "iid", "_used").orderBy("datadate"))
    p = p.withColumns({c: F.when(F.col("_used"), F.col(c)) for c in ("ret", "ret_local", "ret_lag_dif")})
    issue, day = Window.partitionBy("gvkey", "iid"), F.col("datadate")
    inactive = F.coalesce(F.col("secstat") == "I", F.lit(False))
    p = p.withColumn("_end", F.max(F.when(F.col("_used") & (~inactive | (F.col("ret_local") != 0)), day)).over(issue))
    failed = F.coalesce(inactive & F.col("_used") & (day == F.col("_end")) & F.col("dlrsni").isin(FAILURE_REASONS), F.lit(False))
    return p.withColumn("failed", failed).withColumns(
        {c: F.when(F.col("failed"), (1 + F.col(c)) * F.lit(1 + FAILURE_RETURN) - 1).otherwise(F.col(c)) for c in ("ret", "ret_local")}) \
        .drop("_used", "ri", "ri_local")


def comp_security_daily(spark: SparkSession, base: str) -> DataFrame:
    """The global daily security file in USD with returns, delistings, exchanges and flags.

    Shares are cshoc in millions, else the latest reported shares restated by split
    factors; high and low are void on quote-only (prcstd 5) days; dividends convert at
    the dividend currency's rate. The primary-issue flag follows the dated issue history.
    """
    src = Sources(spark, base)
    fx = stored_fx(spark, base)
    # Inactive issues end at their last non-zero return.
    p = issue_days(spark, base).filter(F.coalesce(F.col("secstat") != "I", F.lit(True)) | (F.col("datadate") <= F.col("_end")))
    q = F.coalesce("qunit", F.lit(1.0))
    # Reported shares are those of the firm's ordinary issues, so other issues have no turnover by them.
    reported = F.when(~F.col("iid").contains("W"), safe_div(F.col("csho_fund") * F.col("ajex_fund"), "ajexdi"))
    p = p.withColumns({
        "prc_local": F.col("prccd") / q,
        "prc_high_l": F.when(F.col("prcstd") != 5, F.col("prchd") / q),
        "prc_low_l": F.when(F.col("prcstd") != 5, F.col("prcld") / q),
        "shares": F.coalesce(F.col("cshoc") / 1e6, F.col("csho_fund") * F.col("ajex_fund") / F.col("ajexdi")),
        "tvol": dealer_volume("cshtrd", F.col("exchg") == 14, "datadate"),
        "adjfct": F.col("ajexdi"),
        "volume": F.col("cshtrd"),
        "turnover": safe_div("cshtrd", F.coalesce(F.col("cshoc") / 1e6, reported) * 1e6),
        "has_returns": F.col("datadate") <= F.col("_end"),
    })
    p = with_fx(p, fx, "curcddv", "datadate", "fx_div")
    prc = F.col("prc_local") * F.col("fx")
    p = p.withColumns({
        "prc": prc,
        "prc_high": F.col("prc_high_l") * F.col("fx"),
        "prc_low": F.col("prc_low_l") * F.col("fx"),
        "me": prc * F.col("shares"),
        "dolvol": F.col("tvol") * prc,
        "div_tot": F.coalesce("div", F.lit(0.0)) * F.col("fx_div"),
        "div_cash": F.coalesce("divd", F.lit(0.0)) * F.col("fx_div"),
        "div_spc": F.coalesce("divsp", F.lit(0.0)) * F.col("fx_div"),
    })
    ex = classify_exchanges(src.comp_securities).select("exchg", "exch_main")
    p = p.join(F.broadcast(ex), "exchg", "left")
    p = excess_returns(p.withColumn("date", F.col("datadate")), src.rate_months, 21.0)
    p = primary_issue(p, src.comp_primary, src.comp_company)
    p = p.withColumn("me_company", F.sum("me").over(Window.partitionBy("gvkey", "datadate")))
    return p.select(
        comp_security_id().alias("id"), "gvkey", "iid", "datadate", month_end("datadate").alias("eom"),
        "excntry", F.col("curcdd").alias("curcd"), "exchg", "tpci",
        F.coalesce(F.col("exch_main"), F.lit(0)).alias("exch_main"),
        (F.col("tpci") == "0").cast("int").alias("common"),
        "primary_sec",
        (F.col("prcstd") == 4).cast("int").alias("bidask"),
        "fx", "adjfct", "shares", "me", "dolvol", "tvol", "prc", "prc_high", "prc_low", "prc_local",
        "ret", "ret_local", "ret_exc", "ret_lag_dif", "div_tot", "div_cash", "div_spc", "prcstd", *FOR_PANELS)


def stored_comp_daily(spark: SparkSession, base: str) -> DataFrame:
    """The daily file with what the monthly file and the world panel need beside it."""
    return stored(spark, "comp_security_daily", base, lambda: comp_security_daily(spark, base))


def run_comp_security_daily(spark: SparkSession, base: str) -> DataFrame:
    return stored_comp_daily(spark, base).drop(*FOR_PANELS)


def index_levels(daily: DataFrame) -> DataFrame:
    """Total-return index levels and failures of the stored daily file's usable closes."""
    used = F.col("prc_local").isNotNull() & F.col("curcd").isNotNull() & F.col("prcstd").isin(VALID_PRCSTD)
    local = safe_div("prc_local", "adjfct") * F.col("trfd")
    return daily.filter(used).select("gvkey", "iid", "datadate", F.col("curcd").alias("curcdd"), (local * F.col("fx")).alias("ri"),
                                     local.alias("ri_local"), "failed")


def comp_security_monthly(daily: DataFrame, rets: DataFrame) -> DataFrame:
    """Roll the daily file to months: the last valid close, split-adjusted month high and low (closes count too)
    restated at the last day's factor, summed volume and dividends, and monthly returns
    compounded from the return index between month-end closes. `rets` is the delisting series:
    the month in which an issue failed compounds that loss too."""
    d = daily.filter(F.col("prc").isNotNull() & F.col("curcd").isNotNull() & F.col("prcstd").isin(VALID_PRCSTD))
    last = F.max_by(F.struct("datadate", "prc", "prc_local", "me", "shares", "fx", "adjfct", "curcd",
                             "exch_main", "common", "primary_sec", "bidask", "exchg", "tpci", "excntry", "id"),
                    "datadate")
    agg = (daily.groupBy("gvkey", "iid", "eom").agg(
        F.max(safe_div(F.greatest("prc_high", "prc"), "adjfct")).alias("_hi"),
        F.min(safe_div(F.least("prc_low", "prc"), "adjfct")).alias("_lo"),
        F.sum(safe_div("tvol", "adjfct")).alias("_tv"),
        F.sum("dolvol").alias("dolvol"),
        F.sum(safe_div("div_tot", "adjfct")).alias("_dt"),
        F.sum(safe_div("div_cash", "adjfct")).alias("_dc"),
        F.sum(safe_div("div_spc", "adjfct")).alias("_ds")))
    lastrow = d.groupBy("gvkey", "iid", "eom").agg(last.alias("_l"))
    m = lastrow.join(agg, ["gvkey", "iid", "eom"], "left").select("gvkey", "iid", "eom", "_l.*", "_hi", "_lo",
                                                                  "_tv", "dolvol", "_dt", "_dc", "_ds")
    m = m.withColumns({out: F.col(src_) * F.col("adjfct") for out, src_ in
                       (("prc_high", "_hi"), ("prc_low", "_lo"), ("tvol", "_tv"), ("div_tot", "_dt"),
                        ("div_cash", "_dc"), ("div_spc", "_ds"))}).drop("_hi", "_lo", "_tv", "_dt", "_dc", "_ds")
    # Monthly returns from the index level at the month's last valid day.
    r = rets.filter(F.col("ri").isNotNull()).withColumn("eom", month_end("datadate"))
    rl = r.groupBy("gvkey", "iid", "eom").agg(
        F.max_by(F.struct("ri", "ri_local", "curcdd", "datadate"), "datadate").alias("_r"),
        F.max("failed").alias("_failed"))
    w = Window.partitionBy("gvkey", "iid").orderBy("eom")
    rl = rl.select("gvkey", "iid", "eom", "_failed", "_r.*")
    left = F.when(F.col("_failed"), 1 + FAILURE_RETURN).otherwise(1.0)
    ret = safe_div("ri", F.lag("ri").over(w)) * left - 1
    rl = rl.select("gvkey", "iid", "eom", ret.alias("ret"),
                   F.when(F.col("curcdd") != F.lag("curcdd").over(w), ret)
                   .otherwise(safe_div("ri_local", F.lag("ri_local").over(w)) * left - 1).alias("ret_local"),
                   period_gap(F.lag("eom").over(w), "eom", "month").cast("int").alias("ret_lag_dif"))
    return m.join(rl, ["gvkey", "iid", "eom"], "left")


# Security-months with known bad global returns: (gvkey, iid, month end).
BAD_RETURN_MONTHS = [("002137", "01C", "1983-12-31"), ("002137", "01C", "1984-01-31"), ("013633", "01W", "1995-02-28")]


def apply_corrections(df: DataFrame, bad=BAD_RETURN_MONTHS, cols=("ret", "ret_local", "ret_exc")) -> DataFrame:
    """NULL the returns of known bad security-months (a fixed list, broadcast)."""
    spark = df.sparkSession
    b = spark.createDataFrame([(g, i, d) for g, i, d in bad], "gvkey string, iid string, d string") \
        .select("gvkey", "iid", F.col("d").cast("date").alias("eom"), F.lit(True).alias("_bad"))
    j = df.join(F.broadcast(b), ["gvkey", "iid", "eom"], "left")
    bad_row = F.coalesce(F.col("_bad"), F.lit(False))
    return j.withColumns({c: F.when(~bad_row, F.col(c)) for c in cols if c in df.columns}).drop("_bad")


def run_comp_security_monthly(spark: SparkSession, base: str) -> DataFrame:
    src = Sources(spark, base)
    daily = stored_comp_daily(spark, base)
    m = comp_security_monthly(daily, index_levels(daily))
    m = excess_returns(m.withColumn("date", F.col("eom")), src.rate_months, 1.0).drop("date")
    return stored(spark, "comp_security_monthly", base, lambda: apply_corrections(m))
