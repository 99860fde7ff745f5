"""Exact deduplication through a lasting index of text digests.

The index is a table bucketed and sorted by digest. A delivery is first reduced to one row for each
digest; a sort-merge anti-join finds those that the index lacks, and they are appended. The index
side is never shuffled or rewritten, so a delivery costs what it brings. Adding a delivery again,
also after a stop half-way, changes nothing.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.common import read_table, stored
from panelforge.session import checkpoint_dir

#: A digest held by more than one in SHARE rows is looked up in a broadcast table, which so has fewer than SHARE rows.
SHARE = 10_000


class DigestIndex:
    """digest, id: the texts seen so far and the row that stands for each.

    `path` is a shared folder that later sessions open again with the same number of buckets
    (default: the session's shuffle partitions, so that a join moves the delivery alone).
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark = spark
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.table = "digest_index_" + hashlib.sha1(path.encode()).hexdigest()[:16]
        place = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, id BIGINT) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{place}'")

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, rows: DataFrame) -> None:
        """Append the digests of `rows` (digest, id) that are new, each with its largest id."""
        delivery = rows.groupBy("digest").agg(F.max("id").alias("id"))
        new = delivery.join(self.read().hint("merge"), "digest", "left_anti")
        new.repartition(self.buckets, "digest").select("digest", "id").write.insertInto(self.table)


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, digest: the SHA-256 of each row's text in UTF-8, null counting as empty."""
    return docs.select(F.col(id_col).cast("long").alias("id"),
                       F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")).cast("binary"), 256)).alias("digest"))


def add_from_largest_id(index: DigestIndex, rows: DataFrame, deliveries: int = 4) -> None:
    """Add rows in deliveries of descending ids, so that the largest id of each text enters the index."""
    cuts = rows.agg(F.percentile_approx("id", [i / deliveries for i in range(1, deliveries)])).first()[0] or []
    bounds = sorted(set(cuts))
    part = sum((F.coalesce(F.col("id") > b, F.lit(False)).cast("int") for b in bounds), F.lit(0))
    for i in range(len(bounds), -1, -1):
        index.add(rows.where(part == i))


def exact_copies(rows: DataFrame, index: DigestIndex) -> DataFrame:
    """id, digest, keep_id, group_size: for each row of `rows` the one that stands for its text, and how many rows have that text.

    Every digest must be in the index. Rows without an id are compared like others but stand for a text
    only where no row with an id has it; `keep_id` is then null. Rows equal in id and text stand or fall
    together. An empty table gives an empty result.
    """
    sizes = rows.groupBy("digest").agg(F.count("*").alias("group_size"))
    groups = stored(sizes.join(index.read().hint("merge").withColumnRenamed("id", "keep_id"), "digest"), "text-groups")
    common = groups.where(F.col("group_size") * SHARE > rows.count())
    found = rows.join(F.broadcast(common), "digest", "left")
    rest = found.where("group_size IS NULL").select("digest", "id").join(groups, "digest")
    return found.where("group_size IS NOT NULL").unionByName(rest)


def run_exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Standing of every document among those with the same text; the largest doc_id stays."""
    rows = stored(text_digests(read_table(spark, folder, "documents")), "digests")
    index = DigestIndex(spark, f"{checkpoint_dir(spark)}/digest-index-{uuid.uuid4().hex}")
    add_from_largest_id(index, rows)
    return exact_copies(rows, index).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
