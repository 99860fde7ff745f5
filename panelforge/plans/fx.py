"""Currency rates: US dollars per unit of each currency, from quotes against the pound.

Quotes become a daily calendar per currency (each rate valid until the day before
the currency's next quote), a table bounded by currencies x calendar days. Prices
and statements then take their rate from the currency's month, in a table small enough to broadcast, instead of
a per-currency window over the fact rows, which would put all USD rows in one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import month_index
from ..operators.joins import asof_join, expand_validity
from ..operators.stats import safe_div
from ..session import stored
from ..sources.tables import Sources


def quote_rates(fx_daily: DataFrame) -> DataFrame:
    """USD per unit of each currency on each quote date with a USD quote (USD itself is 1)."""
    q = fx_daily.select(F.upper("tocurd").alias("curcdd"), F.col("datadate").alias("qdate"), "exratd")
    usd = q.filter(F.col("curcdd") == "USD").select("qdate", F.col("exratd").alias("_usd"))
    return (q.join(usd, "qdate")
            .select("curcdd", "qdate", (F.col("_usd") / F.col("exratd")).alias("fx"))
            .dropDuplicates(["curcdd", "qdate"]))


def daily_rates(fx_daily: DataFrame) -> DataFrame:
    """One row per currency and calendar day covered by a quote.

    Each rate holds from its quote date to the day before the next one, the last one for its own day only.
    """
    return expand_validity(quote_rates(fx_daily), ["curcdd"], "qdate", F.col("qdate"), out="date").select("curcdd", "date", "fx")


def stored_fx(spark: SparkSession, base: str) -> DataFrame:
    """The daily rate table, written once per session and source."""
    return stored(spark, "fx", base, lambda: daily_rates(Sources(spark, base).fx_daily))


def run_comp_fx_rates(spark: SparkSession, base: str) -> DataFrame:
    """Write and return daily USD rates per currency, carried over days without a quote."""
    return stored_fx(spark, base)


def with_fx(df: DataFrame, fx: DataFrame, cur: str, date: str, out: str = "fx") -> DataFrame:
    """Attach the daily USD rate of currency column `cur` on `date`.

    A month's rates travel in one row, so the table is small however long its history, and `df` stays where it is.
    """
    months = fx.groupBy(F.col("curcdd").alias("_fc"), month_index("date").alias("_fm")) \
        .agg(F.array(*[F.max(F.when(F.dayofmonth("date") == d, F.col("fx"))) for d in range(1, 32)]).alias("_rates"))
    j = df.join(F.broadcast(months), (F.col(cur) == F.col("_fc")) & (month_index(date) == F.col("_fm")), "left")
    return j.withColumn(out, F.col("_rates")[F.dayofmonth(date) - 1]).drop("_fc", "_fm", "_rates")


def latest_date(df: DataFrame, col: str) -> _dt.date | None:
    """The largest date in a column (one aggregated value, used as a calendar horizon)."""
    return df.agg(F.max(col)).first()[0]


def run_asof_fx_prices(spark: SparkSession, base: str) -> DataFrame:
    """Each daily global close in US dollars at the latest rate on or before its date."""
    src = Sources(spark, base)
    px = src.comp_daily.select("gvkey", "iid", "datadate", "curcdd", "prccd", "qunit")
    last = F.lit(latest_date(src.raw("comp_daily"), "datadate"))
    j = asof_join(px, quote_rates(src.fx_daily), ["curcdd"], "datadate", "qdate", ["fx"], last)
    return j.select("gvkey", "iid", "datadate", "fx",
                    (safe_div("prccd", F.coalesce("qunit", F.lit(1.0))) * F.col("fx")).alias("prc_usd"))
