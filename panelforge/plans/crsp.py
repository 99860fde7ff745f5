"""US security files: names, company links, prices, delisting-adjusted and excess returns.

Monthly and daily files share one plan: de-duplicate the raw rows, attach the name
spell and usable company link valid on the date (interval joins against small
histories), adjust returns for delisting, subtract the risk-free rate of the same
calendar month and sum market equity over the company's share classes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.dates import month_end, month_index
from ..operators.joins import interval_join, resolve_overlaps
from ..operators.panel import dedup_first
from ..operators.stats import safe_div
from ..session import stored
from ..sources.tables import Sources

USABLE_LINK_TYPES = ["LC", "LU", "LS"]
# Delisting codes whose missing delisting return counts as -30%: 500 and 520-583.
DELIST_DEFAULT = -0.3

# Restating dealer-market (exchcd 3) volume for double counting: divide by 2 before
# 2001-02-01, by 1.8 through 2001-12-31, by 1.6 before 2003-12-31.
DEALER_VOLUME_BANDS = [("2001-02-01", 2.0), ("2002-01-01", 1.8), ("2003-12-31", 1.6)]


def name_spells(names: DataFrame) -> DataFrame:
    """Name history with overlapping spells resolved (the latest start wins)."""
    n = names.select("permno", "namedt", "nameendt", "shrcd", "exchcd", "siccd", "naics").distinct()
    return resolve_overlaps(n, ["permno"], "namedt", "nameendt")


def usable_links(links: DataFrame) -> DataFrame:
    """Company links of a usable type, one per security and day (the latest linkdt wins)."""
    lk = (links.filter(F.col("linktype").isin(USABLE_LINK_TYPES))
          .select("lpermno", "gvkey", "liid", "linkdt", "linkenddt", "linktype").distinct())
    return resolve_overlaps(lk, ["lpermno"], "linkdt", "linkenddt")


def attach_names(df: DataFrame, names: DataFrame, date: str = "date",
                 keep=("shrcd", "exchcd", "siccd", "naics")) -> DataFrame:
    return interval_join(df, name_spells(names), [("permno", "permno")], date, "namedt", "nameendt",
                         list(keep))


def attach_links(df: DataFrame, links: DataFrame, date: str = "date") -> DataFrame:
    lk = usable_links(links).withColumnRenamed("liid", "iid")
    return interval_join(df, lk, [("permno", "lpermno")], date, "linkdt", "linkenddt",
                         ["gvkey", "iid", "linktype"])


def rate_months(rates: DataFrame) -> DataFrame:
    """Risk-free rate per month index: t30ret, else rf."""
    return (rates.select(month_index("caldt").alias("_rmi"),
                         F.coalesce("t30ret", "rf").alias("_rf"))
            .dropDuplicates(["_rmi"]))


def delisting_adjust(df: DataFrame, delist: DataFrame, freq: str) -> DataFrame:
    """Compound the delisting return into `ret`.

    Monthly rows match a delisting in the same calendar month, daily rows on the day.
    A missing delisting return is -30% for codes 500 and 520-583, else 0; a row with
    no return but a delisting return takes the delisting return.
    """
    d = delist.select(F.col("permno").alias("_dp"), "dlstdt", "dlret", "dlstcd")
    if freq == "m":
        d = d.withColumn("_dk", month_index("dlstdt"))
        left_key = month_index("date")
    else:
        d = d.withColumn("_dk", F.col("dlstdt"))
        left_key = F.col("date")
    d = d.dropDuplicates(["_dp", "_dk"])
    j = df.join(d, (F.col("permno") == F.col("_dp")) & (left_key == F.col("_dk")), "left")
    code = F.col("dlstcd")
    dl = F.when(F.col("dlret").isNull() & ((code == 500) | code.between(520, 583)), F.lit(DELIST_DEFAULT)) \
        .otherwise(F.col("dlret"))
    ret = F.when(F.col("ret").isNull() & dl.isNotNull(), dl) \
        .otherwise((1 + F.col("ret")) * (1 + F.coalesce(dl, F.lit(0.0))) - 1)
    return j.withColumn("ret", ret).drop("_dp", "_dk", "dlstdt")


def excess_returns(df: DataFrame, rates: DataFrame, scale: float) -> DataFrame:
    """ret_exc = ret - rate of the same calendar month / scale (1 monthly, 21 daily).

    The rate table has one row per month, a bounded dimension, so it is broadcast.
    """
    r = F.broadcast(rate_months(rates))
    j = df.join(r, month_index("date") == F.col("_rmi"), "left")
    return j.withColumn("ret_exc", F.col("ret") - F.col("_rf") / F.lit(scale)).drop("_rmi", "_rf")


def dealer_volume(vol, is_dealer, date) -> F.Column:
    """Volume restated for dealer-market double counting by date band.

    `is_dealer` is an exchange column name (dealer market = code 3) or a boolean column.
    """
    flag = F.col(is_dealer) == 3 if isinstance(is_dealer, str) else is_dealer
    out = F.when(~F.coalesce(flag, F.lit(False)), F.col(vol))
    for cutoff, div in DEALER_VOLUME_BANDS:
        out = out.when(F.col(date) < F.lit(cutoff).cast("date"), F.col(vol) / F.lit(div))
    return out.otherwise(F.col(vol))


def crsp_monthly_returns(src: Sources) -> DataFrame:
    """Distinct monthly rows with delisting-adjusted ret, eom and month index, one per (permno, month)."""
    raw = src.raw("crsp_monthly").withColumns({"eom": month_end("date"), "mi": month_index("date")})
    # Rows agreeing on (permno, date) are copies, so keeping the latest date per month also
    # drops repeated rows: one shuffle instead of two.
    m = dedup_first(raw, ["permno", "eom"], [F.col("date").desc()])
    m = m.withColumn("ret_raw", F.col("ret"))
    m = delisting_adjust(m, src.crsp_delist, "m")
    return m


def crsp_security_monthly(src: Sources) -> DataFrame:
    """The US monthly security file with every column later jobs need."""
    m = crsp_monthly_returns(src)
    m = attach_names(m, src.crsp_names)
    m = attach_links(m, src.ccm_links)
    m = excess_returns(m, src.rate_months, 1.0)
    prc = F.abs("prc")
    pos = (F.col("askhi") > 0) & (F.col("bidlo") > 0) & (F.col("prc") > 0)
    m = m.withColumns({
        "bidask": F.coalesce(F.col("prc") < 0, F.lit(False)).cast("int"),
        "prc_raw": F.col("prc"),
        "prc": prc,
        "me": prc * F.col("shrout") / 1000,
        "vol": F.col("vol") * 100,
        "dolvol": prc * F.col("vol") * 100,
        "exch_main": F.coalesce(F.col("exchcd").isin(1, 2, 3), F.lit(False)).cast("int"),
        "prc_high": F.when(pos, F.col("askhi")),
        "prc_low": F.when(pos, F.col("bidlo")),
    })
    w = Window.partitionBy("permco", "eom")
    wp = Window.partitionBy("permno").orderBy("date")
    div = safe_div((F.col("ret_raw") - F.col("retx")) * F.abs(F.lag("prc_raw").over(wp))
                   * F.lag("cfacshr").over(wp), "cfacshr")
    return m.withColumn("me_company", F.sum("me").over(w)).withColumn("div_tot", div)


def crsp_security_daily(src: Sources) -> DataFrame:
    """The US daily security file with every column later jobs need."""
    d = src.crsp_daily.withColumns({"eom": month_end("date"), "ret_raw": F.col("ret")})
    d = attach_names(d, src.crsp_names)
    d = attach_links(d, src.ccm_links)
    d = delisting_adjust(d, src.crsp_delist, "d")
    d = excess_returns(d, src.rate_months, 21.0)
    pos = (F.col("askhi") > 0) & (F.col("bidlo") > 0) & (F.col("prc") > 0)
    prc = F.abs("prc")
    vol = dealer_volume("vol", "exchcd", "date")
    d = d.withColumns({
        "bidask": F.coalesce(F.col("prc") < 0, F.lit(False)).cast("int"),
        "prc_high": F.when(pos, F.col("askhi")),
        "prc_low": F.when(pos, F.col("bidlo")),
        "prc": prc,
        "me": prc * F.col("shrout") / 1000,
        "vol": vol,
        "dolvol": prc * vol,
        "exch_main": F.coalesce(F.col("exchcd").isin(1, 2, 3), F.lit(False)).cast("int"),
    })
    w = Window.partitionBy("permco", "date")
    return d.withColumn("me_company", F.sum("me").over(w))


MONTHLY_COLUMNS = ["permno", "permco", "eom", "gvkey", "iid", "shrcd", "exchcd", "siccd", "bidask", "prc",
                   "shrout", "me", "ret", "retx", "ret_exc", "vol", "dolvol", "me_company", "exch_main"]
DAILY_COLUMNS = ["permno", "permco", "date", "gvkey", "iid", "shrcd", "exchcd", "bidask", "prc", "prc_high",
                 "prc_low", "me", "ret", "ret_exc", "vol", "dolvol", "me_company", "exch_main"]


def stored_crsp_monthly(spark: SparkSession, base: str) -> DataFrame:
    """The full monthly security file, written once per session and source."""
    return stored(spark, "crsp_security_monthly_full", base,
                  lambda: crsp_security_monthly(Sources(spark, base)))


def stored_crsp_daily(spark: SparkSession, base: str) -> DataFrame:
    """The full daily security file, written once per session and source."""
    return stored(spark, "crsp_security_daily_full", base,
                  lambda: crsp_security_daily(Sources(spark, base)))


def run_crsp_security_monthly(spark: SparkSession, base: str) -> DataFrame:
    """The US monthly security file, read from the stored full table."""
    return stored_crsp_monthly(spark, base).select(*MONTHLY_COLUMNS)


def run_crsp_security_daily(spark: SparkSession, base: str) -> DataFrame:
    """The US daily security file, read from the stored full table."""
    return stored_crsp_daily(spark, base).select(*DAILY_COLUMNS)


def run_dealer_volume_adjustment(spark: SparkSession, base: str) -> DataFrame:
    """Daily volume restated for dealer-market double counting, with the exchange of the day."""
    src = Sources(spark, base)
    d = attach_names(src.crsp_daily.select("permno", "date", "vol").distinct(), src.crsp_names,
                     keep=("exchcd",))
    return d.select("permno", "date", "exchcd", dealer_volume("vol", "exchcd", "date").alias("vol_adj"))


def run_interval_join_links(spark: SparkSession, base: str) -> DataFrame:
    """Each daily US price row with the usable company link valid on its date."""
    src = Sources(spark, base)
    d = attach_links(src.crsp_daily.select("permno", "date").distinct(), src.ccm_links)
    return d.select("permno", "date", "gvkey", "iid", "linktype")


def run_dedup_first(spark: SparkSession, base: str) -> DataFrame:
    """One row per security and day: the first by (prc, vol, ret), NULLs first."""
    d = Sources(spark, base).raw("crsp_daily")
    order = [F.col("prc").asc_nulls_first(), F.col("vol").asc_nulls_first(), F.col("ret").asc_nulls_first()]
    return dedup_first(d, ["permno", "date"], order).select("permno", "date", "prc", "ret", "vol")


def run_replicate_rows(spark: SparkSession, base: str) -> DataFrame:
    """Each delisted security copied n = floor(dlstcd/100) - 1 times, numbered from 1."""
    from ..operators.joins import replicate_rows
    d = Sources(spark, base).crsp_delist
    n = (F.floor(F.col("dlstcd") / 100) - 1).cast("int")
    return replicate_rows(d, n, "copy").select("permno", F.col("copy").cast("int"))


def run_company_market_equity(spark: SparkSession, base: str) -> DataFrame:
    """Market equity of each share class and of its whole company on each date."""
    m = Sources(spark, base).crsp_monthly.withColumn("me", F.abs("prc") * F.col("shrout") / 1000)
    w = Window.partitionBy("permco", "date")
    return m.select("permno", "permco", "date", "me", F.sum("me").over(w).alias("me_company"))
