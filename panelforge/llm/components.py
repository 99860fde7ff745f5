"""Connected components of a link table, by alternating star contractions.

Each pass hangs the neighbours of a node under the smallest one it knows, first the larger
neighbours, then the smaller ones with the node itself. The number of links never grows and
the passes needed grow with the logarithm of the longest chain. Links stay in Spark tables;
the driver only sees whether a pass changed anything. Joins are merged, never broadcast: files of
links are small when compressed and would be taken for small tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.llm.common import stored


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least.hint("merge"), "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    hung = links.join(least.hint("merge"), "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return hung.union(least.select("a", "m")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """node, component: the smallest node reachable from each node that has a link.

    `links` has two comparable columns of one type, in either order; self-links and repeats
    count for nothing, and a table without links gives an empty result.
    """
    a, b = (F.col(c) for c in links.columns)
    now = stored(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct(), "links")
    state = None
    while True:
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state or not seen[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")) \
                .union(now.select("b", "b")).distinct()
        state = seen
        now = stored(_small_star(_large_star(now)), "links")
