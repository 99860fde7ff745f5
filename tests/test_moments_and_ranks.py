"""Mergeable moments against NumPy and pandas, and distributed ranks against pandas ranks."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelforge.operators.moments import Moments, coskewness, group_sums, regression, residual_risk
from panelforge.operators.ranks import distributed_rank


def test_moments_keep_digits_of_a_tiny_spread_around_a_large_mean(spark):
    r = np.random.default_rng(2)
    d = pd.DataFrame({"g": r.integers(0, 3, 300), "y": 1e6 + r.normal(size=300) * 1e-3, "c": 7.7})
    y, c = Moments("y", ["y"], 3), Moments("c", ["c"], 3)
    rows = group_sums(spark.createDataFrame(d), ["g"], [y, c]).selectExpr(
        "g", f"{y.variance(0)} v", f"{y.skewness(0)} s", f"{y.mean(0)} m", f"{c.variance(0)} cv", f"{c.skewness(0)} cs").collect()
    for row in rows:
        x = d.y[d.g == row.g]
        assert (row.v, row.s, row.m) == pytest.approx((x.var(), (x - 1e6).skew(), x.mean()), rel=1e-6)
        assert (row.cv, row.cs) == (0.0, None)


def test_merged_groups_equal_the_whole(spark):
    r = np.random.default_rng(3)
    d = pd.DataFrame({"id": 1, "part": r.integers(0, 5, 200), "y": 50 + r.normal(size=200), "x": r.normal(size=200) - 9})
    m = Moments("m", ["y", "x"], 3)
    sums = group_sums(spark.createDataFrame(d), ["id", "part"], [m]).selectExpr("id", *m.about_common_anchor("id"))
    whole = sums.groupBy("id").agg(*[F.sum(c).alias(c) for c in m.sums()])
    got = regression(whole, m).selectExpr("m_b1", *residual_risk(m), coskewness(m)).first()
    slope, const = np.polyfit(d.x, d.y, 1)
    e, x = d.y - const - slope * d.x, d.x - d.x.mean()
    assert tuple(got) == pytest.approx((slope, np.sqrt((e ** 2).sum() / 198), e.skew(), (e * x * x).mean() / (np.sqrt((e ** 2).mean()) * (x * x).mean())), rel=1e-9)


def test_collinear_or_few_rows_have_no_fit(spark):
    d = spark.createDataFrame([("a", float(i), 2.0 * i, 4.0 * i) for i in range(9)] + [("b", 1.0, 2.0, 3.0)], "g string, y double, u double, v double")
    m = Moments("m", ["y", "u", "v"])
    assert {tuple(r) for r in regression(group_sums(d, ["g"], [m]), m).select("m_b1", "m_b2", "m_sse").collect()} == {(None, None, None)}


@pytest.mark.parametrize("desc", [False, True])
def test_ranks_over_ranges_equal_pandas(spark, desc):
    r = np.random.default_rng(4)
    d = pd.DataFrame({"g": r.choice(["a", "a", "a", "b", None], 3000), "k": range(3000), "x": r.integers(0, 40, 3000).astype(float)})
    d.loc[d.k % 3 == 0, "x"] = 7.0  # a third of all rows tie
    d.loc[d.k % 50 == 1, "x"] = np.nan
    rows = spark.createDataFrame(d).selectExpr("nullif(g, 'NaN') AS g", "k", "nanvl(x, NULL) AS x").repartition(6)
    got = distributed_rank(rows, ["g"], "x", "place", "n", desc).toPandas().set_index("k").sort_index()
    groups = d.groupby(d.g.fillna("-")).x
    want = groups.rank(method="min", ascending=not desc)
    np.testing.assert_array_equal(got.place.astype(float), want)
    np.testing.assert_array_equal(got.n.astype(float), groups.transform("count").where(d.x.notna()))
