"""Helpers that several text operators share: tables, written intermediate results, document keys."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.session import checkpoint_dir

#: One word: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` under the shared checkpoint folder and read it back.

    Later steps start from these files, so a lost executor never repeats the work before
    them, and Spark knows their true size when it chooses between a broadcast and a shuffle.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/text-{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_with_ids(rows: DataFrame, run: Callable, columns: str, ids: Sequence[str] = ("id",)) -> DataFrame:
    """mapInPandas over rows whose `ids` columns come out again, before the other `columns`, exactly as they went in.

    pandas would turn whole numbers beside a null into doubles, so ids travel as text.
    """
    kinds = {c: rows.schema[c].dataType for c in ids}
    out = rows.withColumns({c: F.col(c).cast("string") for c in ids}).mapInPandas(run, ", ".join([*[f"{c} string" for c in ids], columns]))
    return out.withColumns({c: F.col(c).cast(t) for c, t in kinds.items()})


def document_key(id_col: str, text_col: str) -> Column:
    """Id and text hash: tells rows apart that repeat an id with another text."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("sig"))
