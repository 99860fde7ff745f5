"""Exact top-k search by inner product, with a uniform threshold in three phases.

The components of the vectors are cut into groups, and each group gives every vector a local score
for a query. 1: the highest local scores of each group name some vectors; the k-th best whole
score among them is a safe cutoff, since the true k-th best can't be lower. 2: a vector that
reaches the cutoff must reach cutoff / groups in at least one group, so only such entries are
collected. 3: their scores are completed, and those at or above the cutoff are ranked.

Queries go to the tasks in blocks of bounded size, each block in a pass over all vectors. A task
returns at most k entries per query, so copies of one vector can't swell a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelforge.llm.common import read_table, stored

#: Component groups, queries in a block (at 1024 components these are 16 MB), and scores held at once for each group.
GROUPS, BLOCK, SCORES = 4, 2048, 1 << 21
_NONE = np.iinfo(np.int64).min


def usable_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 1024) -> DataFrame:
    """id, v: components as floor(scale * x); rows without an id, a vector or a finite component go."""
    x = F.col(vector_col)
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))
    return rows.where(F.col(id_col).isNotNull() & x.isNotNull()).where(F.forall(x, finite)) \
        .select(F.col(id_col).alias("id"), F.transform(x, lambda c: F.floor(c.cast("double") * scale)).alias("v"))


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact a @ b.T of integers: in doubles as long as no sum can reach 2^53."""
    top = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(1, a.shape[1])
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if top < 2**53 else a @ b.T


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to smaller ids."""
    if len(ids) > k:
        edge = np.partition(scores, len(scores) - k)[len(scores) - k]
        at = np.flatnonzero(scores >= edge)
        return at[np.lexsort((ids[at], -scores[at]))[:k]]
    return np.lexsort((ids, -scores))


class _Block:
    """A block of queries of one length, asked of batches of vectors."""

    def __init__(self, ids: list[int], vectors: list[list[int]], k: int):
        self.ids, self.vectors, self.k = np.array(ids, np.int64), np.array(vectors, np.int64).reshape(len(ids), len(vectors[0])), k
        self.cuts = [self.vectors.shape[1] * g // GROUPS for g in range(GROUPS + 1)]

    def slices(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The batches in parts so small that all queries times a part's vectors stay within SCORES."""
        size = max(1, SCORES // len(self.ids))
        for batch in batches:
            for start in range(0, len(batch), size):
                yield batch.iloc[start:start + size]

    def local_scores(self, batch: pd.DataFrame) -> tuple[np.ndarray, list[np.ndarray]]:
        """Ids, and for each group an array of queries by vectors; a query's own id scores lowest in the sum."""
        fit = batch[batch["v"].map(len) == self.vectors.shape[1]]
        ids = fit["id"].to_numpy(np.int64)
        v = np.array(fit["v"].tolist(), np.int64).reshape(len(ids), self.vectors.shape[1])
        return ids, [_products(self.vectors[:, a:b], v[:, a:b]) for a, b in zip(self.cuts, self.cuts[1:])]

    def leaders(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Phase 1: whole scores of the vectors that lead some group's list."""
        best = np.full((len(self.ids), 0), _NONE)
        for batch in self.slices(batches):
            ids, parts = self.local_scores(batch)
            if not len(ids):
                continue
            total, n = sum(parts), min(self.k + 1, len(ids))
            lead = np.concatenate([np.argpartition(-p, n - 1, axis=1)[:, :n] for p in parts], axis=1)
            lead.sort(axis=1)
            scores = np.take_along_axis(total, lead, axis=1)
            again = np.concatenate([np.zeros((len(lead), 1), bool), lead[:, 1:] == lead[:, :-1]], axis=1)
            scores[again | (ids[lead] == self.ids[:, None])] = _NONE
            best = -np.sort(-np.concatenate([best, scores], axis=1), axis=1)[:, :self.k]
        q, r = np.nonzero(best > _NONE)
        yield pd.DataFrame({"query": self.ids[q], "score": best[q, r]})

    def sufficient(self, batches: Iterator[pd.DataFrame], cutoff: np.ndarray) -> Iterator[pd.DataFrame]:
        """Phases 2 and 3: entries that reach the uniform threshold in a group, completed and compared with the cutoff."""
        kept = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(self.ids)
        for batch in self.slices(batches):
            ids, parts = self.local_scores(batch)
            enough = np.zeros((len(self.ids), len(ids)), bool)
            for p in parts:
                enough |= p >= np.ceil(cutoff / GROUPS)[:, None]
            q, c = np.nonzero(enough)
            scores = sum(p[q, c] for p in parts)
            good = (scores >= cutoff[q]) & (ids[c] != self.ids[q])
            q, c, scores = q[good], c[good], scores[good]
            edges = np.searchsorted(q, np.arange(len(self.ids) + 1))
            for i in np.unique(q).tolist():
                a, b = edges[i], edges[i + 1]
                all_ids, all_scores = np.concatenate([kept[i][0], ids[c[a:b]]]), np.concatenate([kept[i][1], scores[a:b]])
                top = _best(all_ids, all_scores, self.k)
                kept[i] = all_ids[top], all_scores[top]
        yield pd.DataFrame({"query": self.ids.repeat([len(i) for i, _ in kept]), "vec": np.concatenate([i for i, _ in kept]),
                            "score": np.concatenate([s for _, s in kept])})


def _ranked(rows: DataFrame, k: int, *order: Column) -> DataFrame:
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("rank") <= k)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """query, rank, vec, score: the k highest inner products of each query with all vectors but its own id.

    Both tables have `id` (long) and `v` (array of long), as `usable_vectors` gives them. Ties go to
    smaller ids; a query with fewer candidates gets them all. Vectors of another length than the
    query's have no inner product with it. Of queries that repeat an id the smallest vector asks.
    """
    queries = stored(queries.groupBy("id").agg(F.min("v").alias("v")).withColumn("length", F.size("v")), "queries")
    out = vectors.sparkSession.createDataFrame([], "query long, rank int, vec long, score long")
    for length, n in sorted((r[0], r[1]) for r in queries.groupBy("length").count().collect()):
        blocks = -(-n // BLOCK)
        for part in range(blocks):
            here = queries.where((F.col("length") == length) & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == part)).orderBy("id").collect()
            if not here:
                continue
            block = _Block([r.id for r in here], [r.v for r in here], k)
            leaders = vectors.mapInPandas(block.leaders, "query long, score long")
            found = dict(_ranked(leaders, k, F.desc("score")).where(F.col("rank") == k).select("query", "score").collect())
            cutoff = np.array([found.get(i, -2**62) for i in block.ids.tolist()], np.int64)
            entries = vectors.mapInPandas(lambda b, block=block, cutoff=cutoff: block.sufficient(b, cutoff), "query long, vec long, score long")
            out = out.union(_ranked(entries, k, F.desc("score"), F.asc("vec")).select("query", "rank", "vec", "score"))
    return out


def run_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every vector whose id is divisible by 100, among all others."""
    vectors = stored(usable_vectors(read_table(spark, folder, "embeddings")), "vectors")
    return top_k(vectors, vectors.where(F.col("id") % 100 == 0)) \
        .select(F.col("query").alias("query_id"), "rank", F.col("vec").alias("vec_id"), "score")
