"""Statement standardisation: format choice, year-to-date to quarter, trailing sums,
USD conversion, month grids and point-in-time availability.

Every per-firm step is a window or self-join partitioned by firm (and fiscal year-end
month or currency), so work spreads over firms; a firm's history is at most a few
hundred statements. Currency conversion is an equi-join with the daily rate table on
(currency, date), never a per-currency window over statement rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.dates import month_end_from_index, month_index
from ..operators.panel import complete_panel, dedup_first, populate_forward, prefer_source
from ..operators.stats import pos_div
from ..session import stored
from ..sources.schemas import ANNUAL_ITEMS, QUARTERLY_BALANCE, QUARTERLY_FLOWS, QUARTERLY_YTD
from ..sources.tables import Sources, drop_repeats
from .fx import stored_fx, with_fx

# Months after the fiscal year end before a statement is public, and its maximum age.
PUBLICATION_LAG_MONTHS = 4
MAX_STATEMENT_AGE_MONTHS = 18
# Months a reported share count stays valid.
SHARES_VALID_MONTHS = 12

# Year-to-date items and the quarterly items they stand in for.
YTD_TO_QUARTER = {"oancfy": "oancfq", "capxy": "capxq", "dvy": "dvq"}
# Quarterly flows summed over four quarters, with the year-to-date item used in Q4 as a fallback.
TTM_FLOWS = {"saleq": "saley", "niq": None, "ibq": None, "cogsq": "cogsy"}

MONEY_ITEMS = [c for c in ANNUAL_ITEMS]


# ---------------------------------------------------------------- annual statements

def candidate_statements(annual: DataFrame) -> DataFrame:
    """Consolidated domestic standard and international historical-standard filings,
    industrial or financial format; exact repeated rows once."""
    fmt_ok = (((F.col("popsrc") == "D") & (F.col("datafmt") == "STD"))
              | ((F.col("popsrc") == "I") & (F.col("datafmt") == "HIST_STD")))
    return drop_repeats(annual.filter((F.col("consol") == "C") & fmt_ok & F.col("indfmt").isin("INDL", "FS")),
                        "comp_annual")


def choose_format(candidates: DataFrame) -> DataFrame:
    """One statement per (gvkey, datadate): a lone candidate, or of two the industrial one;
    three or more candidates drop the date. International rows get ni = ib + xi + do."""
    one = prefer_source(candidates, ["gvkey", "datadate"], F.col("indfmt") == "INDL",
                        tie_break=[F.when(F.col("popsrc") == "D", 0).otherwise(1), F.col("datafmt")])
    intl_ni = F.col("ib") + F.coalesce("xi", F.lit(0.0)) + F.coalesce("do", F.lit(0.0))
    return one.withColumn("ni", F.when(F.col("popsrc") == "I", intl_ni).otherwise(F.col("ni")))


def annual_statements(src: Sources) -> DataFrame:
    return choose_format(candidate_statements(src.raw("comp_annual")))


def run_fundamentals_format_choice(spark: SparkSession, base: str) -> DataFrame:
    """One annual statement per firm and date, industrial format preferred."""
    a = annual_statements(Sources(spark, base))
    return a.select("gvkey", "datadate", "indfmt", "curcd", "sale", "at", "ni")


def statements_to_usd(df: DataFrame, fx: DataFrame, items: list[str], cur: str = "curcd",
                      date: str = "datadate", suffix: str = "") -> DataFrame:
    """Money items times the USD rate of the statement currency on its date.

    A missing rate makes the money items NULL and keeps the row.
    """
    j = with_fx(df, fx, cur, date, "fx")
    return j.withColumns({c + suffix: F.col(c) * F.col("fx") for c in items})


def run_fundamentals_to_usd(spark: SparkSession, base: str) -> DataFrame:
    """Annual sale, assets, income and common equity in US dollars at the fiscal year end."""
    a = annual_statements(Sources(spark, base))
    u = statements_to_usd(a, stored_fx(spark, base), ["sale", "at", "ni", "ceq"], suffix="_usd")
    return u.select("gvkey", "datadate", "curcd", "fx", "sale_usd", "at_usd", "ni_usd", "ceq_usd", "emp")


# ---------------------------------------------------------------- quarterly statements

def quarterly_statements(src: Sources) -> DataFrame:
    """Industrial consolidated quarterly rows, one per (gvkey, datadate): the smaller datafmt."""
    q = drop_repeats(src.raw("comp_quarterly").filter((F.col("indfmt") == "INDL") & (F.col("consol") == "C")),
                     "comp_quarterly")
    return dedup_first(q, ["gvkey", "datadate"], [F.col("datafmt"), F.col("popsrc")])


def quarterize(q: DataFrame, pairs: dict[str, str] = YTD_TO_QUARTER) -> DataFrame:
    """Fill missing quarterly items from year-to-date items.

    A year-to-date value becomes a quarter's value by subtracting the same item of the
    previous fiscal quarter (same firm, fiscal year-end month and fiscal year); Q1 is
    taken as is. The previous quarter comes from a self-join on that key, an equi-join
    that partitions by firm.
    """
    keys = ["gvkey", "fyr", "fyearq"]
    prev = (q.select(*keys, (F.col("fqtr") + 1).alias("fqtr"), "datadate",
                     *[F.col(y).alias(f"_p_{y}") for y in pairs])
            .withColumn("_r", F.row_number().over(Window.partitionBy(*keys, "fqtr")
                                                  .orderBy(F.col("datadate").desc())))
            .filter("_r = 1").drop("_r", "datadate"))
    j = q.join(prev, keys + ["fqtr"], "left")
    out = {}
    for y, xq in pairs.items():
        qv = F.when(F.col("fqtr") == 1, F.col(y)).otherwise(F.col(y) - F.col(f"_p_{y}"))
        out[xq] = F.coalesce(F.col(xq), qv)
    return j.withColumns(out).drop(*[f"_p_{y}" for y in pairs])


def run_quarterize_ytd(spark: SparkSession, base: str) -> DataFrame:
    """Quarterly operating cash flow, capex and dividends, from year-to-date items where missing."""
    q = quarterize(quarterly_statements(Sources(spark, base)))
    return q.select("gvkey", "datadate", "fyearq", "fqtr", "oancfq", "capxq", "dvq")


def trailing_four_quarters(q: DataFrame, flows: dict[str, str | None] = TTM_FLOWS) -> DataFrame:
    """Sum flows over the row and the three before it (same firm, fiscal year-end month and
    currency) when their fiscal quarters add to 10 and all four values are present; else in
    Q4 the year-to-date item, else NULL."""
    w = Window.partitionBy("gvkey", "fyr", "curcdq").orderBy("datadate").rowsBetween(-3, 0)
    four = (F.count(F.lit(1)).over(w) == 4) & (F.sum("fqtr").over(w) == 10)
    cols = {}
    for f, ytd in flows.items():
        full = four & (F.count(F.col(f)).over(w) == 4)
        fallback = F.when(F.col("fqtr") == 4, F.col(ytd)) if ytd else F.lit(None).cast("double")
        cols[f[:-1] + "_ttm"] = F.when(full, F.sum(F.col(f)).over(w)).otherwise(fallback)
    return q.withColumns(cols)


def run_trailing_four_quarters(spark: SparkSession, base: str) -> DataFrame:
    """Trailing-twelve-month sales, income and cost of goods sold from quarterly filings."""
    q = trailing_four_quarters(quarterly_statements(Sources(spark, base)))
    return q.select("gvkey", "datadate", "sale_ttm", "ni_ttm", "ib_ttm", "cogs_ttm",
                    F.col("ibq").alias("ni_qtr"), F.col("saleq").alias("sale_qtr"))


# ---------------------------------------------------------------- month grids

def run_complete_monthly_panel(spark: SparkSession, base: str) -> DataFrame:
    """Each firm's statements on a gap-free month grid from its first to its last statement."""
    a = annual_statements(Sources(spark, base)).select("gvkey", "datadate", "at", "sale")
    g = complete_panel(a, ["gvkey"], "datadate", out="month_end", flag="data_available")
    return g.select("gvkey", "month_end", F.col("data_available").cast("int"), "at", "sale")


def run_populate_forward_shares(spark: SparkSession, base: str) -> DataFrame:
    """Each annual share count carried forward until the next report or 12 months."""
    a = annual_statements(Sources(spark, base)).select("gvkey", "datadate", "csho")
    p = populate_forward(a, ["gvkey"], "datadate", SHARES_VALID_MONTHS, out="month_end")
    return p.select("gvkey", "month_end", "csho", F.col("datadate").alias("source_date"))


def point_in_time(df: DataFrame, keys: list[str], date: str = "datadate",
                  lag: int = PUBLICATION_LAG_MONTHS, max_age: int = MAX_STATEMENT_AGE_MONTHS,
                  out: str = "public_date") -> DataFrame:
    """Repeat each statement at every month end in which it is the latest public one.

    Statement month d is usable from month d+lag while before d+max_age and before the
    next statement's month + lag. Later statements never change earlier months' rows.
    """
    w = Window.partitionBy(*keys).orderBy(date)
    mi = month_index(date)
    start = mi + lag
    stop = F.least(mi + max_age, F.coalesce(month_index(F.lead(date).over(w)) + lag, mi + max_age))
    r = df.withColumn("_a", start).withColumn("_b", stop)
    r = r.withColumn("_mi", F.explode(F.when(F.col("_b") > F.col("_a"), F.sequence("_a", F.col("_b") - 1))))
    return r.withColumn(out, month_end_from_index("_mi")).drop("_a", "_b", "_mi")


def public_accounts(annual: DataFrame) -> DataFrame:
    """Assets and sales at each month end at which they are the firm's latest public ones."""
    a = choose_format(candidate_statements(annual)).select("gvkey", "datadate", "at", "sale")
    return point_in_time(a, ["gvkey"]).select("gvkey", "public_date", "datadate", "at", "sale")


def run_point_in_time_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Annual statements made usable from four months after fiscal year end for up to 18 months."""
    return public_accounts(Sources(spark, base).raw("comp_annual"))


def annual_grid(a: DataFrame) -> DataFrame:
    """Statements on the firm's month grid with `mi`, `data_available` and NULL items on padded months."""
    g = complete_panel(a, ["gvkey"], "datadate", out="month_end", flag="data_available")
    return g.drop("datadate").withColumnRenamed("month_end", "datadate")


def grid_lag(c: str, k: int, keys=("gvkey",)) -> Column:
    """Value of the same firm k months earlier on the grid, only when the currency agrees."""
    w = Window.partitionBy(*keys).orderBy("mi").rangeBetween(-k, -k)
    same = F.first("curcd").over(w) == F.col("curcd")
    return F.when(same, F.first(c).over(w))


def run_asset_growth(spark: SparkSession, base: str) -> DataFrame:
    """One-year growth of total assets and sales on the firm's month grid."""
    a = annual_statements(Sources(spark, base)).select("gvkey", "datadate", "curcd", "at", "sale")
    g = annual_grid(a)
    have = F.col("data_available") == 1
    return g.select("gvkey", "datadate",
                    F.when(have, pos_div("at", grid_lag("at", 12)) - 1).alias("at_gr1"),
                    F.when(have, pos_div("sale", grid_lag("sale", 12)) - 1).alias("sale_gr1"))


# ---------------------------------------------------------------- standardized accounts

ANNUAL_KEEP = ["gvkey", "datadate", "curcd", "indfmt", "popsrc", "sich", "naicsh", "csho", "ajex", "emp"]


def standardized_annual(spark: SparkSession, base: str, to_usd: bool = True) -> DataFrame:
    """Annual statements worldwide: format choice, derived items, USD conversion, fiscal market equity.

    The fiscal market equity is the company's market equity at the fiscal year-end month
    from the US monthly file (through the company link) or the global monthly file.
    """
    from .world import fiscal_market_equity
    a = annual_statements(Sources(spark, base))
    if to_usd:
        a = statements_to_usd(a, stored_fx(spark, base), MONEY_ITEMS).withColumn("curcd", F.lit("USD"))
    me = fiscal_market_equity(spark, base)
    a = a.join(me, ["gvkey", "datadate"], "left")
    return a.select(*ANNUAL_KEEP, *MONEY_ITEMS, "me_fiscal")


def stored_standardized_annual(spark: SparkSession, base: str) -> DataFrame:
    return stored(spark, "standardized_annual", base, lambda: standardized_annual(spark, base))


def run_standardized_annual_accounts(spark: SparkSession, base: str) -> DataFrame:
    return stored_standardized_annual(spark, base)


def standardized_quarterly(spark: SparkSession, base: str, to_usd: bool = True) -> DataFrame:
    """Quarterly statements: year-to-date items quarterized, flows summed over four quarters,
    balance items taken as they are, converted to USD."""
    q = quarterly_statements(Sources(spark, base))
    q = q.withColumn("niq", F.coalesce("niq", F.col("ibq") + F.coalesce("xiq", F.lit(0.0))))
    q = q.withColumn("ppegtq", F.coalesce("ppegtq", F.col("ppentq") + F.col("dpactq")))
    pairs = {y: y[:-1] + "q" for y in QUARTERLY_YTD if y[:-1] + "q" in QUARTERLY_FLOWS}
    q = quarterize(q, pairs)
    flows = {f: (f[:-1] + "y" if f[:-1] + "y" in QUARTERLY_YTD else None) for f in QUARTERLY_FLOWS}
    q = trailing_four_quarters(q, flows)
    ttm = [f[:-1] + "_ttm" for f in QUARTERLY_FLOWS]
    q = q.withColumns({"ni_qtr": F.col("ibq"), "sale_qtr": F.col("saleq"),
                       "ocf_qtr": F.coalesce(F.col("oancfq"),
                                             F.col("ibq") + F.col("dpq") - F.coalesce("wcaptq", F.lit(0.0)))})
    balance = {b[:-1]: F.col(b) for b in QUARTERLY_BALANCE}
    q = q.withColumns(balance)
    money = ttm + list(balance) + ["ni_qtr", "sale_qtr", "ocf_qtr"]
    if to_usd:
        q = statements_to_usd(q, stored_fx(spark, base), money, cur="curcdq").withColumn("curcdq", F.lit("USD"))
    return q.select("gvkey", "datadate", F.col("curcdq").alias("curcd"), "fyr", "fyearq", "fqtr",
                    "cshoq", "ajexq", *money)


def stored_standardized_quarterly(spark: SparkSession, base: str) -> DataFrame:
    return stored(spark, "standardized_quarterly", base, lambda: standardized_quarterly(spark, base))


def run_standardized_quarterly_accounts(spark: SparkSession, base: str) -> DataFrame:
    return stored_standardized_quarterly(spark, base)
