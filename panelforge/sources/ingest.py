"""Storing raw deliveries: one-shot ingestion and restartable incremental merges."""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def ingest_table(df: DataFrame, path: str, update: bool = False) -> DataFrame:
    """Drop exact repeated rows and store the table at `path`.

    An existing target is left alone unless `update` is set, in which case it is
    replaced. Running twice gives the same stored rows. Returns the stored table.
    """
    df.distinct().write.mode("overwrite" if update else "ignore").parquet(path)
    return df.sparkSession.read.parquet(path)


def fingerprints(deliveries: list[tuple[str, DataFrame]]) -> dict[str, str]:
    """Row count and summed row hashes of each delivery, whatever the order of its rows; all in one job."""
    hashed = [df.select(F.lit(str(i)).alias("id"), F.xxhash64(*df.columns).cast("decimal(38,0)").alias("h")) for i, df in deliveries]
    if not hashed:
        return {}
    sums = reduce(DataFrame.union, hashed).groupBy("id").agg(F.concat_ws("-", F.count("h"), F.sum("h")).alias("f"))
    return dict.fromkeys((str(i) for i, _ in deliveries), "0") | {r.id: r.f for r in sums.collect()}


class MergeTable:
    """A stored table that takes deliveries as upserts by key and can resume after a stop.

    Layout under `root`:
      data/delivery=<id>/  the de-duplicated rows of each applied delivery
      log/                 one small Parquet file per application: (delivery, seq, fingerprint)

    Applying a delivery overwrites only its own partition (dynamic partition
    overwrite) and is logged after the write succeeds, so a stop at any point leaves
    either no trace or a partition that the resumed run overwrites again. Reading
    keeps, per key, the row of the latest logged delivery; rows of unlogged
    (interrupted) deliveries are ignored. A delivery whose content has changed since it
    was logged is applied again, and keeps the place of its first application, so an old
    one never brings old values back. Folder names carry a prefix, so that ids such as
    001 stay text.
    """

    LOG = "delivery string, seq long, fingerprint string"

    def __init__(self, spark: SparkSession, root: str, keys: list[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = keys

    def applied(self) -> DataFrame:
        """delivery, place, fingerprint: each logged delivery, when it first came, and its content when it last did."""
        try:
            log = self.spark.read.schema(self.LOG).parquet(f"{self.root}/log")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            log = self.spark.createDataFrame([], self.LOG)
        return log.groupBy("delivery").agg(F.min("seq").alias("place"), F.max_by("fingerprint", "seq").alias("fingerprint"), F.max("seq").alias("last"))

    def apply(self, delivery: DataFrame, delivery_id: str, fingerprint: str | None = None) -> None:
        """Upsert one delivery; rows of one key within a delivery are copies (a delivery guarantee)."""
        fingerprint = fingerprint or fingerprints([(delivery_id, delivery)])[str(delivery_id)]
        rows = delivery.dropDuplicates(self.keys).withColumn("delivery", F.lit(f"id-{delivery_id}"))
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("delivery").parquet(f"{self.root}/data"))
        seq = (self.applied().agg(F.max("last")).first()[0] or 0) + 1
        self.spark.createDataFrame([(str(delivery_id), seq, fingerprint)], self.LOG).write.mode("append").parquet(f"{self.root}/log")

    def read(self) -> DataFrame:
        data = self.spark.read.parquet(f"{self.root}/data")
        data = data.withColumn("delivery", F.substring("delivery", 4, 1 << 30))
        j = data.join(F.broadcast(self.applied().select("delivery", "place")), "delivery")  # one row per delivery
        w = Window.partitionBy(*self.keys).orderBy(F.col("place").desc())
        return (j.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
                .drop("_rn", "place", "delivery"))

    def run(self, deliveries: list[tuple[str, DataFrame]]) -> DataFrame:
        """Apply, in order, every delivery that is new or has changed, then return the merged table."""
        done = {r.delivery: r.fingerprint for r in self.applied().collect()}
        now = fingerprints(deliveries)
        for did, df in deliveries:
            if done.get(str(did)) != now[str(did)]:
                self.apply(df, did, now[str(did)])
        return self.read()


def split_by_year(df: DataFrame, date: str) -> list[tuple[str, DataFrame]]:
    """Deliveries of a table cut by calendar year, in year order (one small list of years)."""
    years = sorted(r[0] for r in df.select(F.year(date)).distinct().collect() if r[0] is not None)
    day = lambda y: F.lit(f"{y:04d}-01-01").cast("date")  # a range of days lets Parquet skip row groups
    return [(str(y), df.filter((F.col(date) >= day(y)) & (F.col(date) < day(y + 1)))) for y in years]
