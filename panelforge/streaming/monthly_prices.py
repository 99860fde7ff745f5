"""Running month summary of global daily prices, maintained by Structured Streaming.

State is one small record per issue-month: the last valid close, the highest and lowest
split-adjusted price, and each trading day's volume (at most 31 numbers, which also count
the days). Repeated rows change none of these and late rows simply join their month, so the
result after all input equals a batch summary. Each trigger emits the updated issue-months; the sink appends
them with the batch id and readers keep the latest row per issue-month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..operators.stats import safe_div
from ..session import _tag, checkpoint_dir, store_root
from ..sources.schemas import SCHEMAS

KEYS = ["gvkey", "iid", "eom"]


def monthly_price_state(prices: DataFrame) -> DataFrame:
    """Aggregate daily rows (batch or stream) into the issue-month summary."""
    unit = F.coalesce("qunit", F.lit(1.0))
    close = F.struct("datadate", safe_div("prccd", unit).alias("prc"), "ajexdi")
    adjusted = lambda c: safe_div(safe_div(c, unit), "ajexdi")
    agg = prices.groupBy("gvkey", "iid", F.last_day("datadate").alias("eom")).agg(
        F.max(F.when(F.col("prccd").isNotNull(), close)).alias("last"),
        F.max(adjusted("prchd")).alias("hi"), F.min(adjusted("prcld")).alias("lo"),
        F.collect_set(F.struct(F.dayofmonth("datadate").cast("tinyint").alias("day"), F.col("cshtrd").alias("vol"))).alias("days"))
    traded = F.filter(F.col("days.vol"), lambda v: v.isNotNull())
    return agg.select(
        *KEYS, F.size(F.array_distinct("days.day")).cast("long").alias("n_days"), F.col("last.datadate").alias("last_date"),
        F.col("last.prc").alias("prc"), (F.col("hi") * F.col("last.ajexdi")).alias("prc_high"),
        (F.col("lo") * F.col("last.ajexdi")).alias("prc_low"),
        F.when(F.size(traded) > 0, F.aggregate(traded, F.lit(0.0), lambda total, v: total + v)).alias("cshtrd"))


def latest_per_key(out: DataFrame) -> DataFrame:
    """The last emitted row of each issue-month."""
    w = Window.partitionBy(*KEYS).orderBy(F.col("batch_id").desc())
    return out.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn", "batch_id")


def run_stream(spark: SparkSession, source_dir: str, out_path: str, checkpoint: str,
               file_glob: str = "*.parquet") -> DataFrame:
    """Process every price file available in `source_dir` as a stream, then return the summary."""
    stream = (spark.readStream.schema(SCHEMAS["comp_daily"]).option("pathGlobFilter", file_glob)
              .parquet(source_dir))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(out_path)

    q = (monthly_price_state(stream).writeStream.outputMode("update")
         .option("checkpointLocation", checkpoint)
         .foreachBatch(write_batch).trigger(availableNow=True).start())
    q.awaitTermination()
    return latest_per_key(spark.read.parquet(out_path))


def run_stream_monthly_prices(spark: SparkSession, base: str) -> DataFrame:
    tag = _tag(base)
    # A pattern, since a stream takes a plain path for a folder, and the table may be one file.
    return run_stream(spark, f"{base.rstrip('/')}/comp_daily.[p]arquet",
                      f"{store_root(spark)}/stream/monthly_prices/{tag}",
                      f"{checkpoint_dir(spark)}/stream-monthly-prices-{tag}-{store_root(spark)[-12:]}")
