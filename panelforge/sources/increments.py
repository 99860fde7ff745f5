"""Results that follow their input: only keys whose rows changed are computed again."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class KeyedResult:
    """A stored table computed key by key, such as one firm's months from its statements.

    Layout under `root`:
      data/version=<n>/  the rows of the keys that version n computed
      keys/version=<n>/  these keys with a fingerprint of their input, also keys whose input has gone

    A refresh compares each key's input with its last fingerprint and adds a version for those that
    differ. Rows are written before keys, and a version counts once its keys are there, so a stop half-way
    leaves the result as it was. Use another `root` when `compute` changes.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str], compute: Callable[[DataFrame], DataFrame]):
        self.spark, self.root, self.keys, self.compute = spark, root.rstrip("/"), keys, compute

    def latest(self) -> DataFrame | None:
        """Each key's last version and fingerprint."""
        try:
            log = self.spark.read.parquet(f"{self.root}/keys")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return log.groupBy(*self.keys).agg(F.max("version").alias("version"), F.max_by("input", "version").alias("input"))

    def changed(self, source: DataFrame) -> DataFrame:
        """Keys whose input differs from what the stored result was computed from; `input` is NULL for keys that have gone."""
        mark = F.concat_ws("-", F.count(F.lit(1)), F.sum(F.xxhash64(*source.columns).cast("decimal(38,0)")))
        now, then = source.groupBy(*self.keys).agg(mark.alias("input")), self.latest()
        if then is None:
            return now
        return now.join(then.select(*self.keys, F.col("input").alias("_then")), self.keys, "full") \
            .filter(~F.col("input").eqNullSafe(F.col("_then"))).select(*self.keys, "input")

    def refresh(self, source: DataFrame) -> DataFrame:
        """Bring the result up to date with `source` (keys never NULL) and return it."""
        then = self.latest()
        version = 1 if then is None else (then.agg(F.max("version")).first()[0] or 0) + 1
        staged = f"{self.root}/staged/version={version}"
        self.changed(source).write.mode("overwrite").parquet(staged)
        changed = self.spark.read.parquet(staged)
        if then is None or not changed.isEmpty():
            rows = source.join(changed.filter("input IS NOT NULL").select(*self.keys), self.keys, "left_semi").select(*source.columns)
            self.compute(rows).write.mode("overwrite").parquet(f"{self.root}/data/version={version}")
            changed.write.mode("overwrite").parquet(f"{self.root}/keys/version={version}")
        return self.read()

    def read(self) -> DataFrame:
        valid = self.latest().filter("input IS NOT NULL").select(*self.keys, "version")
        return self.spark.read.parquet(f"{self.root}/data").join(valid, [*self.keys, "version"]).drop("version")
