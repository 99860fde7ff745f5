"""Jobs that store raw deliveries and summarise them with sketches."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import _tag, lasting_root, store_root, written
from ..sources.increments import KeyedResult
from ..sources.ingest import MergeTable, ingest_table, split_by_year
from ..sources.tables import Sources, read_source
from .accounting import public_accounts
from .compustat import stored_index_returns
from .fx import stored_fx, with_fx


def run_ingest_comp_daily(spark: SparkSession, base: str, update: bool = False) -> DataFrame:
    """Load the daily price file with its declared schema, drop exact repeats and store it."""
    path = f"{lasting_root(spark)}/ingest/comp_daily/{_tag(base)}"
    return ingest_table(read_source(spark, base, "comp_daily", fresh=True), path, update=update)


def run_incremental_daily_merge(spark: SparkSession, base: str) -> DataFrame:
    """Merge yearly deliveries of daily prices into a stored table by (gvkey, iid, datadate).

    A later run applies only years that are new or whose rows have changed.
    """
    raw = read_source(spark, base, "comp_daily", fresh=True)
    table = MergeTable(spark, f"{lasting_root(spark)}/merge/comp_daily/{_tag(base)}", ["gvkey", "iid", "datadate"])
    merged = table.run(split_by_year(raw, "datadate"))
    return merged.select("gvkey", "iid", "datadate", "prccd", "cshtrd", "curcdd")


def run_updated_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Point-in-time accounts kept from run to run: only firms with new or changed statements are computed again."""
    source = read_source(spark, base, "comp_annual", fresh=True)
    accounts = KeyedResult(spark, f"{lasting_root(spark)}/accounts/{_tag(base)}", ["gvkey"], public_accounts)
    return accounts.refresh(source)


#: Checks of a day's price row, by name. A comparison with a missing value never fails.
PRICE_CHECKS = {
    "price": "prccd IS NULL OR prccd <= 0",
    "currency": "curcdd IS NULL",
    "rate": "curcdd IS NOT NULL AND _fx IS NULL",
    "factor": "ajexdi IS NULL OR trfd IS NULL OR ajexdi <= 0 OR trfd <= 0",
    "unit": "qunit <= 0",
    "range": "prchd < prcld",
    "outside": "prchd >= prcld AND (prccd < prcld OR prccd > prchd)",
    "reversal": "(_r > 3 OR _next > 3) AND (1 + _r) * (1 + _next) - 1 < 0.5",
}


def audited_prices(prices: DataFrame, rates: DataFrame, returns: DataFrame) -> DataFrame:
    """Price rows with `failed`: the names of the checks that each one fails.

    A reversal is a jump of over 300% that the next day takes back, or that takes back a fall.
    """
    issue = Window.partitionBy("gvkey", "iid").orderBy("datadate")
    moves = returns.select("gvkey", "iid", "datadate", F.col("ret_local").alias("_r"), F.lead("ret_local").over(issue).alias("_next"))
    p = with_fx(prices, rates, "curcdd", "datadate", "_fx").join(moves, ["gvkey", "iid", "datadate"], "left")
    checks = F.array(*[F.when(F.expr(rule), F.lit(name)) for name, rule in PRICE_CHECKS.items()])
    return p.withColumn("failed", F.array_compact(checks)).drop("_fx", "_r", "_next")


def run_daily_price_audit(spark: SparkSession, base: str) -> DataFrame:
    """One row for each failed check of a delivered price.

    The rows go to a quarantine table, the others to a clean one, and a small report counts failures by
    check and exchange; all three lie in the run's store folder.
    """
    src, root = Sources(spark, base), f"{store_root(spark)}/price-audit/{_tag(base)}-{uuid.uuid4().hex[:8]}"
    rows = written(audited_prices(src.comp_daily, stored_fx(spark, base), stored_index_returns(spark, base)), "audited-prices")
    rows.filter("size(failed) = 0").drop("failed").write.parquet(f"{root}/clean")
    rows.filter("size(failed) > 0").write.parquet(f"{root}/quarantine")
    failures = spark.read.parquet(f"{root}/quarantine").withColumn("check", F.explode("failed"))
    failures.groupBy("check", "exchg").agg(F.count(F.lit(1)).alias("rows")).write.parquet(f"{root}/report")
    return failures.select("gvkey", "iid", "datadate", "check", "prccd", "curcdd")


def approx_distinct_issues(prices: DataFrame, exact_below: int = 1000, rsd: float = 0.01) -> DataFrame:
    """Distinct issues per exchange and year: a HyperLogLog estimate, made exact for small groups.

    Groups whose estimate is below `exact_below` are recounted exactly from their
    (exchange, year, issue) keys, which a map-side distinct shrinks to at most one row
    per issue-year before the shuffle.
    """
    p = prices.select("exchg", F.year("datadate").alias("year"), "gvkey", "iid")
    est = p.groupBy("exchg", "year").agg(
        F.approx_count_distinct(F.concat_ws("|", "gvkey", "iid"), rsd).alias("approx"))
    small = est.filter(F.col("approx") < exact_below).select("exchg", "year")
    exact = (p.join(F.broadcast(small), ["exchg", "year"], "left_semi").distinct()
             .groupBy("exchg", "year").agg(F.count(F.lit(1)).alias("exact")))
    return (est.join(exact, ["exchg", "year"], "left")
            .select("exchg", F.col("year").cast("int"),
                    F.coalesce("exact", "approx").cast("long").alias("issues")))


def run_approx_distinct_issues(spark: SparkSession, base: str) -> DataFrame:
    return approx_distinct_issues(Sources(spark, base).raw("comp_daily"))


def run_approx_return_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate 1st, 50th and 99th percentiles of daily returns per day, with exact counts."""
    r = stored_index_returns(spark, base).filter(F.col("ret").isNotNull())
    agg = r.groupBy("datadate").agg(F.count("ret").alias("n"),
                                    F.percentile_approx("ret", [0.01, 0.5, 0.99], 10000).alias("_p"))
    return agg.select("datadate", "n", F.col("_p")[0].alias("p01"), F.col("_p")[1].alias("p50"),
                      F.col("_p")[2].alias("p99"))
