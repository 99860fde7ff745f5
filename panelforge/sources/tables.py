"""Scan raw tables from a folder of Parquet files with their declared schemas."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import SCHEMAS


_SCANS: dict[tuple, DataFrame] = {}


def read_source(spark: SparkSession, base: str, name: str, fmt: str = "parquet", fresh: bool = False) -> DataFrame:
    """Scan `<base>/<name>.<fmt>` with the table's declared schema.

    The scan is defined once per session and path (a lazy plan, no data is held), so
    jobs that use a table several times do not list its files again. With `fresh` the
    files are listed anew, for jobs that look for new deliveries.
    """
    key = (id(spark), base.rstrip("/"), name, fmt)
    if key in _SCANS and not fresh:
        return _SCANS[key]
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    if fmt == "csv":
        df = reader.option("header", "true").csv(f"{base}/{name}.csv")
    else:
        df = reader.format(fmt).load(f"{base}/{name}.{fmt}")
    if name not in SCHEMAS:
        df = normalize_types(df)
    _SCANS[key] = df
    return df


# Columns on which two rows of a table are exact copies when they agree (a delivery
# guarantee). De-duplicating on them equals dropping exact repeats, but unlike a
# whole-row distinct it lets the scan read only the columns a job uses.
COPY_KEYS: dict[str, list[str]] = {
    "comp_daily": ["gvkey", "iid", "datadate"],
    "comp_monthly": ["gvkey", "iid", "datadate"],
    "comp_primary": ["gvkey", "item", "effdate"],
    "comp_company": ["gvkey"],
    "comp_securities": ["gvkey", "iid"],
    "crsp_daily": ["permno", "date"],
    "crsp_monthly": ["permno", "date"],
    "crsp_names": ["permno", "namedt"],
    "crsp_delist": ["permno"],
    "comp_annual": ["gvkey", "datadate", "indfmt", "datafmt", "popsrc", "consol"],
    "comp_quarterly": ["gvkey", "datadate", "indfmt", "datafmt", "popsrc", "consol"],
    "comp_gics": ["gvkey", "indfrom"],
    "comp_gics_global": ["gvkey", "indfrom"],
    "fx_daily": ["tocurd", "datadate"],
    "rate_months": ["caldt"],
}


#: Rows that one task gets to sort, at most about.
ROWS_A_TASK = 1 << 18


def dealt(df: DataFrame, *keys: str, rows: int | None = None) -> DataFrame:
    """Deal rows by their keys into as many tasks as keep each one's sorts in memory.

    Spark merges small partitions by their compressed size, and merged ones can be too large to sort once read; it
    leaves a given number as it is. `rows` is their number where counting `df` itself would repeat work.
    """
    n = df.count() if rows is None else rows
    return df.repartition(max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), n // ROWS_A_TASK + 1), *keys)


def drop_repeats(df: DataFrame, name: str) -> DataFrame:
    """Remove exact repeated rows of a raw table."""
    keys = COPY_KEYS.get(name)
    return df.dropDuplicates(keys) if keys else df.distinct()


def read_distinct(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A raw table with exact repeated rows removed (deliveries repeat some rows)."""
    return drop_repeats(read_source(spark, base, name), name)


class Sources:
    """The raw tables of one delivery folder, read lazily and de-duplicated."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def raw(self, name: str) -> DataFrame:
        return read_source(self.spark, self.base, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            key = (id(self.spark), self.base, name, "distinct")
            if key not in _SCANS:
                _SCANS[key] = read_distinct(self.spark, self.base, name)
            return _SCANS[key]
        raise AttributeError(name)


def normalize_types(df: DataFrame) -> DataFrame:
    """One type per identifier and date column, for inputs not read with a declared schema.

    gvkey becomes a 6-character zero-padded string, permno and permco long integers, and
    every column whose name ends in `date` (or `dt`) a date. A value that doesn't fit becomes NULL.
    """
    cols = {}
    for c, t in df.dtypes:
        if c == "gvkey":
            cols[c] = F.lpad(F.col(c).try_cast("long").cast("string"), 6, "0")
        elif c in ("permno", "permco", "lpermno"):
            cols[c] = F.col(c).try_cast("long")
        elif (c.endswith("date") or c.endswith("dt")) and t != "date":
            cols[c] = F.col(c).try_cast("date")
    return df.withColumns(cols) if cols else df


def write_panel(df: DataFrame, path: str, keys: list[str], date: str, buckets: int | None = None) -> DataFrame:
    """Store a panel at a new `path`, bucketed by its keys and ordered by keys and date within files.

    The returned table can be joined or grouped on the keys without a shuffle. `buckets` defaults to the
    session's shuffle partitions; two tables join without one if they have equally many.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = "panel_" + hashlib.sha1(path.encode()).hexdigest()[:16]
    (df.repartition(n, *keys).write.format("parquet").bucketBy(n, *keys).sortBy(*keys, date)
     .option("path", path).saveAsTable(table))
    return spark.table(table)
