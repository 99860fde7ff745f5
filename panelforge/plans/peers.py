"""For each stock and year, the stocks of its country whose monthly returns move most like its own.

Stocks of a country and year are dealt into blocks of bounded size. A task compares two blocks by
matrix products, which give the correlations of all their pairs over common months, and returns
only the best few partners of each stock. So every pair is compared, but none is ever a row.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.dates import month_end_from_index, month_index
from .security_months import stored_security_months

# Functions of this module travel to the workers by value, so they needn't have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MONTHS, MIN_MONTHS, PEERS = 60, 36, 10
#: Stocks in a block, on average; two blocks' matrices then take about 100 MB.
BLOCK = 1000
#: Correlations are rounded to this many decimals, so that equal ones tie however they were summed.
DECIMALS = 12
# Below this share of a stock's own variance, that of the common months is computed from the returns themselves.
DOUBTFUL = 1e-6


def correlations(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Common months and correlation of each row of a with each row of b; NaN marks a missing return.

    The correlation is NaN for pairs in which either return is constant over the common months.
    """
    def parts(x):
        have = ~np.isnan(x)
        n = have.sum(axis=1, keepdims=True)
        z = np.where(have, x, 0.0)
        z = np.where(have, z - z.sum(axis=1, keepdims=True) / n, 0.0)
        spread = np.sqrt((z * z).sum(axis=1, keepdims=True) / n)
        return have.astype(float), z / np.where(spread > 0, spread, 1.0)
    (ha, za), (hb, zb) = parts(a), parts(b)
    n = ha @ hb.T
    with np.errstate(invalid="ignore", divide="ignore"):
        sa, sb = za @ hb.T, ha @ zb.T
        va, vb = (za * za) @ hb.T - sa * sa / n, ha @ (zb * zb).T - sb * sb / n
        r = (za @ zb.T - sa * sb / n) / np.sqrt(va * vb)
    for i, j in zip(*np.nonzero((n > 1) & ~((va > DOUBTFUL * n) & (vb > DOUBTFUL * n)))):
        both = ~np.isnan(a[i]) & ~np.isnan(b[j])
        x, y = a[i][both], b[j][both]
        r[i, j] = np.nan
        if x.min() < x.max() and y.min() < y.max():
            x, y = x - x.mean(), y - y.mean()
            r[i, j] = (x / np.linalg.norm(x)) @ (y / np.linalg.norm(y))
    return n.astype(int), np.round(np.clip(r, -1, 1), DECIMALS)


def _best(ids: np.ndarray, peers: np.ndarray, n: np.ndarray, r: np.ndarray, k: int) -> pd.DataFrame:
    """The k best partners of each row; `peers` must ascend, so that the stable sort breaks ties by id."""
    order = np.argsort(-r, axis=1, kind="stable")[:, :k]
    rows = np.repeat(np.arange(len(ids)), order.shape[1])
    cols = order.ravel()
    out = pd.DataFrame({"id": ids[rows], "peer_id": peers[cols], "months": n[rows, cols], "correlation": r[rows, cols]})
    return out[out["correlation"].notna()]


def return_peers(stocks: DataFrame, returns: DataFrame, months: int = MONTHS, least: int = MIN_MONTHS, k: int = PEERS, block: int = BLOCK) -> DataFrame:
    """The k most correlated partners of each stock over the `months` months that end in a December.

    `stocks` has id, excntry and mi, the month index of the December; `returns` has id, mi and ret.
    A pair needs `least` common months. Ties go to the lower id.
    """
    year = ["excntry", "end"]
    ends = stocks.select("id", "excntry", F.col("mi").alias("end"))
    # A return counts in each year's window that covers it.
    to_december = F.pmod(-F.col("mi"), F.lit(12))
    windows = F.sequence(F.col("mi") + to_december, F.col("mi") + (months - 1), F.lit(12))
    dated = returns.filter(F.col("ret").isNotNull() & ~F.isnan("ret") & (to_december < months)) \
        .select("id", "mi", "ret", F.explode(windows).alias("end"))
    series = dated.join(ends, ["id", "end"]).groupBy("id", *year) \
        .agg(F.collect_list(F.struct((F.col("mi") - F.col("end") + (months - 1)).alias("at"), "ret")).alias("r")) \
        .filter(F.size("r") >= least)
    blocks = ends.groupBy(*year).agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    own, other = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"), F.col("other")
    dealt = series.join(blocks, year).withColumn("own", own) \
        .select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")) \
        .select("id", *year, "r", "own", F.least("own", other).alias("a"), F.greatest("own", other).alias("b"))

    def compare(g: pd.DataFrame) -> pd.DataFrame:
        g = g.sort_values("id")
        x = np.full((len(g), months), np.nan)
        for row, values in zip(x, g["r"]):
            for v in values:
                row[v["at"]] = v["ret"]
        ids, first = g["id"].to_numpy(), (g["own"] == g["a"]).to_numpy()
        same = g["a"].iloc[0] == g["b"].iloc[0]
        second = first if same else ~first
        n, r = correlations(x[first], x[second])
        r[n < least] = np.nan
        if same:  # both views of a pair get the value above the diagonal
            r = np.triu(r, 1) + np.triu(r, 1).T
            np.fill_diagonal(r, np.nan)
        found = [_best(ids[first], ids[second], n, r, k)]
        if not same:
            found.append(_best(ids[second], ids[first], n.T, r.T, k))
        return pd.concat(found).assign(end=g["end"].iloc[0])[["id", "end", "peer_id", "months", "correlation"]]
    best = dealt.groupBy(*year, "a", "b").applyInPandas(compare, "id long, end int, peer_id long, months int, correlation double")
    order = Window.partitionBy("id", "end").orderBy(F.desc("correlation"), "peer_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k) \
        .select("id", month_end_from_index("end").alias("eom"), "rank", "peer_id", "months", "correlation")


def run_return_peers(spark: SparkSession, base: str) -> DataFrame:
    """Ten peers of every main stock at each year's end, from five years of monthly returns."""
    m = stored_security_months(spark, base)
    december = m.filter((F.col("main") == 1) & (F.month("eom") == 12))
    return return_peers(december.select("id", "excntry", month_index("eom").alias("mi")), m.filter("ret_lag_dif = 1").select("id", month_index("eom").alias("mi"), "ret"))
