"""Remove repeated runs of lines, found with a suffix array over line ids.

Every line gets a rank in the order of line ids. Prefix doubling then ranks runs of 2, 4, 8, ...
lines by the pair of ranks of their halves: sort the distinct pairs, number them in order. Runs
that occur once drop out of each pass, since nothing longer that starts with them can repeat.
Two suffixes share their first n lines exactly if the ranks of the run's first and last
power-of-two part agree; such suffixes are one interval of common prefix in the suffix array.
The earliest keeps its lines, later copies lose them.

Only runs that hold just enough words are compared: those that would hold too few without their
last line, or without their first. Every longer repeat is a union of such runs. The first kind
covers it up to the lines at its end that hold too few words by themselves, the second kind these.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelforge.llm.common import document_key, map_with_ids, read_table, stored


def run_lengths(words: np.ndarray, least: int) -> np.ndarray:
    """For each line, the smallest and largest length of the runs to compare from it on; 0 if the text ends before.

    The smallest holds `least` words. Longer ones count as long as they hold fewer without the first line.
    """
    total = np.concatenate([[0], np.cumsum(words)])
    end = np.searchsorted(total, total + least)
    ends = np.column_stack([end[:-1], np.maximum(end[:-1], end[1:] - 1)])
    return np.where(ends[:, :1] <= len(words), ends - np.arange(len(words))[:, None], 0)


def _line_table(docs: DataFrame, id_col: str, text_col: str, least: int) -> DataFrame:
    """doc, pos, line (hash), shortest and longest (lengths of the runs to compare from here on) for every line."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            texts = [(t or b"").split(b"\n") for t in b["text"]]
            counts = [len(t) for t in texts]
            hashes = np.fromiter((xxhash.xxh64_intdigest(x) for t in texts for x in t), np.uint64, sum(counts))
            lengths = np.concatenate([run_lengths(np.array([len(x.split()) for x in t]), least) for t in texts] or [np.zeros((0, 2), np.int64)])
            yield pd.DataFrame({
                "id": b["id"].repeat(counts).array, "sig": b["sig"].repeat(counts).array,
                "pos": np.concatenate([np.arange(n) for n in counts] or [np.arange(0)]), "line": hashes.view(np.int64),
                "shortest": lengths[:, 0], "longest": lengths[:, 1]})

    rows = docs.select(document_key(id_col, text_col).alias("doc"), F.col(text_col).cast("binary").alias("text")) \
        .select("doc.id", "doc.sig", "text")
    return map_with_ids(rows, run, "sig long, pos long, line long, shortest long, longest long") \
        .select(F.struct("id", "sig").alias("doc"), "pos", "line", "shortest", "longest")


def _one_row_each(lines: DataFrame) -> DataFrame:
    """The lines of rows that are equal in id and text, once."""
    again = stored(lines.where("pos = 0").groupBy("doc").count().where("count > 1").select("doc"), "repeated-rows")
    if again.isEmpty():
        return lines
    return lines.join(again, "doc", "left_anti").unionByName(lines.join(again, "doc", "left_semi").dropDuplicates(["doc", "pos"]))


def _ranked(rows: DataFrame, key: list[str]) -> DataFrame:
    """Replace the key by its rank in sorted order; rows whose key occurs once go.

    Row numbers of a globally sorted table grow with the order, which is all that a rank needs.
    """
    repeated = rows.groupBy(*key).count().where("count > 1").select(*key).orderBy(*key)
    ranks = stored(repeated.withColumn("rank", F.monotonically_increasing_id()), "line-ranks")
    return rows.join(ranks, key).drop(*key)


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 10) -> DataFrame:
    """doc, pos, n: runs of n lines that also begin at an earlier place.

    Together they cover every line of every repeated run that holds `least` words or more. Earlier
    means a smaller id, then a smaller line number; rows without an id come first.
    """
    lines = _one_row_each(stored(_line_table(docs, id_col, text_col, least), "lines"))
    longest = lines.agg(F.max("longest")).first()[0] or 0
    level = stored(_ranked(lines, ["line"]), "line-level")
    found, size = [], 1
    while size <= longest:
        lengths = F.sequence(F.greatest("shortest", F.lit(size)), F.least("longest", F.lit(2 * size - 1)))
        here = level.where((F.col("longest") >= size) & (F.col("shortest") < 2 * size)).select("doc", "pos", "rank", F.explode(lengths).alias("n"))
        ends = level.select("doc", F.col("pos").alias("end"), F.col("rank").alias("last"))
        found.append(here.withColumn("end", F.col("pos") + F.col("n") - size).join(ends, ["doc", "end"])
                     .select("doc", "pos", "n", "rank", "last"))
        if 2 * size > longest:
            break
        ahead = Window.partitionBy("doc").orderBy("pos").rangeBetween(size, size)
        pairs = level.withColumn("second", F.first("rank").over(ahead)).where("second is not null")
        level = stored(_ranked(pairs.withColumnRenamed("rank", "first"), ["first", "second"]), "line-level")
        size *= 2
    if not found:
        return lines.select("doc", "pos", F.col("shortest").alias("n")).where("false")
    runs = stored(reduce(DataFrame.unionByName, found), "line-runs")
    place, key = F.struct("doc", "pos"), ["n", "rank", "last"]
    first = runs.groupBy(*key).agg(F.min(place).alias("kept"), F.count("*").alias("copies")).where("copies > 1")
    return runs.join(first, key).where(F.struct(F.col("doc"), F.col("pos")) > F.col("kept")).select("doc", "pos", "n")


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 10,
                        removed_col: str = "lines_removed") -> DataFrame:
    """The rows with later copies of repeated line runs cut from the text, plus `removed_col`, which replaces a column of that name.

    Every row stays, if need be with an empty text; a null text stays null. Lines of a document
    that repeats itself count as copies too. Rows equal in id and text are cut alike.
    """
    runs = repeated_runs(docs, id_col, text_col, least).groupBy("doc") \
        .agg(F.collect_list(F.struct("pos", "n")).alias("runs"))

    @F.pandas_udf("text string, removed long")
    def cut(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        out = []
        for text, found in zip(texts, runs):
            if text is None or found is None:
                out.append((text, 0))
                continue
            lines = text.split("\n")
            edge = np.zeros(len(lines) + 1, np.int64)
            np.add.at(edge, [r["pos"] for r in found], 1)
            np.add.at(edge, [r["pos"] + r["n"] for r in found], -1)
            stay = np.cumsum(edge[:-1]) == 0
            out.append(("\n".join(x for x, s in zip(lines, stay) if s), int((~stay).sum())))
        return pd.DataFrame(out, columns=["text", "removed"])

    key = document_key(id_col, text_col)
    joined = docs.withColumn("_doc", key).join(runs.withColumnsRenamed({"doc": "_run_doc", "runs": "_runs"}),
                                               F.col("_doc") == F.col("_run_doc"), "left")
    done = joined.withColumn("_cut", cut(F.col(text_col), F.col("_runs")))
    return done.select(*[F.col("_cut.text").alias(c) if c == text_col else F.col(c) for c in docs.columns if c != removed_col],
                       F.col("_cut.removed").alias(removed_col))


def run_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The whole documents table without later copies of line runs of ten words or more."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs)


def documents_without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with cut texts and their new length; a null text stays null, and other columns stay as they are."""
    return drop_repeated_lines(docs, removed_col="_lines_removed").withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)
