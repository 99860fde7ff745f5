"""Factor turnover and alphas, return peers and failure models against brute-force versions. All rows are made up."""

from __future__ import annotations

import datetime as dt
from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelforge.functions.dates import month_end_from_index
from panelforge.plans.peers import correlations, return_peers

D = dt.date


def by_month(spark, rows, schema):
    """Rows whose month `mi`, counted from the start of 2000, becomes the month end `eom`."""
    return spark.createDataFrame(rows, schema).withColumn("eom", month_end_from_index(F.col("mi") + 24000)).drop("mi")


@pytest.mark.parametrize("block", [4, 1000])
def test_peers_equal_every_pair_correlated(spark, block):
    r = np.random.default_rng(4)
    ends, n = (2019 * 12 + 12, 2020 * 12 + 12), 14
    x = pd.DataFrame(r.normal(size=(n, 30)).round(1), columns=range(ends[1] - 29, ends[1] + 1))
    x = x.mask(r.random(x.shape) < 0.25)
    x.iloc[3] = x.iloc[2]                       # equal returns tie with everyone
    x.iloc[5] = x.iloc[5].where(x.iloc[5].isna(), 0.1)  # constant: no partner
    country = ["USA" if i < 10 else "DEU" for i in range(n)]
    stocks = spark.createDataFrame([(i, country[i], e) for i in range(n) for e in ends if (i, e) != (1, ends[1])], "id long, excntry string, mi int")
    returns = spark.createDataFrame([(i, m, None if np.isnan(v) else float(v)) for i, row in x.iterrows() for m, v in row.items()], "id long, mi int, ret double")
    want = {}
    for e in ends:
        w = x[[m for m in x.columns if e - 12 < m <= e]]
        for i, j in permutations(range(n), 2):
            both = w.loc[i].notna() & w.loc[j].notna()
            a, b = w.loc[i][both], w.loc[j][both]
            if country[i] == country[j] and both.sum() >= 6 and a.nunique() > 1 and b.nunique() > 1 and (e == ends[0] or 1 not in (i, j)):
                want.setdefault((i, e), []).append((-round(np.corrcoef(a, b)[0, 1], 9), j, int(both.sum())))
    got = {}
    for g in return_peers(stocks, returns, months=12, least=6, k=3, block=block).orderBy("id", "eom", "rank").collect():
        got.setdefault((g.id, g.eom.year * 12 + 12), []).append((-round(g.correlation, 9), g.peer_id, g.months))
    assert got == {key: sorted(v)[:3] for key, v in want.items()}


def test_returns_constant_over_common_months_have_no_correlation():
    a = np.array([[0.1, 0.1, 0.1, 0.1, 1e6], [1e-3, 2e-3, 3e-3, 5e-3, 1e6]])
    b = np.array([[1.0, 2.0, 3.0, 4.0, np.nan]])
    n, r = correlations(a, b)
    assert n.tolist() == [[4], [4]] and np.isnan(r[0, 0]) and r[1, 0] == pytest.approx(np.corrcoef([1, 2, 3, 5], [1, 2, 3, 4])[0, 1])
