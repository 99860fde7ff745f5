"""Spark session defaults and the shared storage location for written tables."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# One id per Python process, so two runs never overwrite each other's stored tables.
_RUN_ID = uuid.uuid4().hex[:12]
_STORED: dict[tuple, DataFrame] = {}


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None,
                  app: str = "panelforge", extra: dict | None = None) -> SparkSession:
    """A session with adaptive execution, UTC time, no web UI and streaming state on disk.

    Without `shuffle_partitions` the cluster's own setting holds; a handful suits a local session.
    """
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    On a cluster it must be set (a shared file system). Only a local-mode session
    without it gets a fresh folder of its own, as in tests.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(found)
        return found.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder")
    path = tempfile.mkdtemp(prefix="panelforge-ckpt-")
    sc.setCheckpointDir(path)
    return path


def lasting_root(spark: SparkSession) -> str:
    """Folder for tables that later runs find again: panelforge.store.dir, else under the folder set in spark.checkpoint.dir."""
    root = spark.conf.get("panelforge.store.dir", None) or \
        (spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)).rstrip("/") + "/panelforge-store"
    return root.rstrip("/")


def store_root(spark: SparkSession) -> str:
    """Folder for tables of this run: under panelforge.store.dir, else under the checkpoint folder."""
    root = spark.conf.get("panelforge.store.dir", None)
    if not root:
        root = checkpoint_dir(spark).rstrip("/") + "/panelforge-store"
    return root.rstrip("/") + f"/run-{_RUN_ID}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table once to the shared store and read it back, so that every use sees the same rows."""
    path = f"{store_root(df.sparkSession)}/steps/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _tag(*parts: str) -> str:
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:10]


def stored(spark: SparkSession, name: str, source: str, build, write=None) -> DataFrame:
    """Build a table once per session and source folder, write it as Parquet and read it back.

    Reading the written table back cuts the lineage, so later jobs that reuse the table
    start from files on the shared store rather than recomputing (or losing) it when an
    executor goes away. `write` (table, path) may store it in another way and return what it stored.
    """
    key = (id(spark), name, os.path.abspath(source) if "://" not in source else source)
    if key in _STORED:
        return _STORED[key]
    path = f"{store_root(spark)}/{name}/{_tag(*map(str, key[1:]))}"
    df = build()
    if write:
        out = write(df, f"{path}-{uuid.uuid4().hex[:8]}")  # a new place, also after a failed attempt
    else:
        df.write.mode("overwrite").option("compression", "zstd").parquet(path)
        out = spark.read.parquet(path)
    _STORED[key] = out
    return out
