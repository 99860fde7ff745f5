"""Generic operators on small hand-built inputs, including NULLs, ties and repeated keys."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelforge.operators.joins import asof_join, expand_validity, interval_join, replicate_rows, resolve_overlaps
from panelforge.operators.panel import complete_panel, dedup_first, populate_forward, prefer_source
from panelforge.operators.moments import Moments, group_sums, regression
from panelforge.operators.stats import adjusted_skewness, winsorize
from panelforge.plans.accounting import point_in_time

D = dt.date


def test_interval_join_takes_latest_overlapping_spell_with_open_and_inclusive_bounds(spark):
    hist = spark.createDataFrame(
        [(1, D(2020, 1, 1), D(2020, 6, 30), "a"), (1, D(2020, 3, 1), None, "b"), (2, D(2020, 1, 1), D(2020, 1, 31), "c")],
        "k int, s date, e date, v string")
    facts = spark.createDataFrame(
        [(1, D(2019, 12, 31)), (1, D(2020, 1, 1)), (1, D(2020, 3, 1)), (1, D(2030, 1, 1)), (2, D(2020, 1, 31)),
         (2, D(2020, 2, 1)), (3, D(2020, 1, 1))], "k int, d date")
    got = interval_join(facts, resolve_overlaps(hist, ["k"], "s", "e"), [("k", "k")], "d", "s", "e", ["v"])
    rows = {(r.k, r.d): r.v for r in got.collect()}
    assert rows == {(1, D(2019, 12, 31)): None, (1, D(2020, 1, 1)): "a", (1, D(2020, 3, 1)): "b",
                    (1, D(2030, 1, 1)): "b", (2, D(2020, 1, 31)): "c", (2, D(2020, 2, 1)): None,
                    (3, D(2020, 1, 1)): None}


def test_replicate_rows_skips_zero_negative_and_null(spark):
    df = spark.createDataFrame([(1, 3), (2, 0), (3, -1), (4, None)], "id int, n int")
    got = sorted((r.id, r.copy) for r in replicate_rows(df, "n").collect())
    assert got == [(1, 1), (1, 2), (1, 3)]


def test_asof_join_equals_pandas_merge_asof(spark):
    r = np.random.default_rng(6)
    day = lambda n: pd.Timestamp("2019-01-01") + pd.to_timedelta(n, "D")
    left = pd.DataFrame({"k": r.choice(["a", "b", "c", "none"], 800), "d": day(r.integers(0, 900, 800)), "i": range(800)}).sort_values("d")
    right = pd.DataFrame({"k": r.choice(["a", "b", "c"], 60), "e": day(r.integers(-100, 700, 60)), "v": range(60)}).drop_duplicates(["k", "e"]).sort_values("e")
    sides = [spark.createDataFrame(x.astype({c: str})).withColumn(c, F.to_date(c)) for x, c in ((left, "d"), (right, "e"))]
    sides[0] = sides[0].unionByName(spark.createDataFrame([(None, D(2020, 1, 1), -1), ("a", None, -2)], "k string, d date, i long"))
    last = F.lit(D(2021, 12, 31))
    for until, tolerance in ((None, None), (F.date_add("e", 90), pd.Timedelta(89, "D"))):
        got = {x.i: x.v for x in asof_join(*sides, ["k"], "d", "e", ["v"], last, until).collect()}
        want = pd.merge_asof(left, right, left_on="d", right_on="e", by="k", tolerance=tolerance)
        assert got == {i: None if np.isnan(v) else v for i, v in zip(want.i, want.v)} | {-1: None, -2: None}


def test_expand_validity_covers_until_next_row_and_last_row_only_its_day(spark):
    df = spark.createDataFrame([("X", D(2020, 1, 1), 1.0), ("X", D(2020, 1, 4), 2.0)], "c string, d date, v double")
    got = sorted((r.date, r.v) for r in expand_validity(df, ["c"], "d", F.col("d"), out="date").collect())
    assert got == [(D(2020, 1, 1), 1.0), (D(2020, 1, 2), 1.0), (D(2020, 1, 3), 1.0), (D(2020, 1, 4), 2.0)]


def test_dedup_first_and_prefer_source(spark):
    df = spark.createDataFrame([(1, None, "x"), (1, 2.0, "y"), (2, 1.0, "z")], "k int, v double, s string")
    got = sorted((r.k, r.s) for r in dedup_first(df, ["k"], [F.col("v").asc_nulls_first()]).collect())
    assert got == [(1, "x"), (2, "z")]
    src = spark.createDataFrame([(1, "FS"), (1, "INDL"), (2, "FS"), (3, "A"), (3, "B"), (3, "C")], "k int, f string")
    kept = sorted((r.k, r.f) for r in prefer_source(src, ["k"], F.col("f") == "INDL").collect())
    assert kept == [(1, "INDL"), (2, "FS")]


def test_complete_panel_fills_gaps_and_flags(spark):
    df = spark.createDataFrame([("g", D(2020, 1, 31), 1.0), ("g", D(2020, 4, 30), 2.0), ("h", D(2021, 2, 28), 3.0)],
                               "k string, d date, v double")
    got = sorted((r.k, r.eom, r.data_available, r.v) for r in complete_panel(df, ["k"], "d").collect())
    assert got == [("g", D(2020, 1, 31), 1, 1.0), ("g", D(2020, 2, 29), 0, None), ("g", D(2020, 3, 31), 0, None),
                   ("g", D(2020, 4, 30), 1, 2.0), ("h", D(2021, 2, 28), 1, 3.0)]


def test_populate_forward_stops_at_next_report_or_max_months(spark):
    df = spark.createDataFrame([("g", D(2020, 1, 31), 1.0), ("g", D(2020, 3, 31), 2.0)], "k string, d date, v double")
    got = sorted((r.month_end, r.v) for r in populate_forward(df, ["k"], "d", 3).collect())
    assert got == [(D(2020, 1, 31), 1.0), (D(2020, 2, 29), 1.0), (D(2020, 3, 31), 2.0), (D(2020, 4, 30), 2.0),
                   (D(2020, 5, 31), 2.0)]


def test_point_in_time_lag_age_and_supersession(spark):
    df = spark.createDataFrame([("g", D(2019, 12, 31)), ("g", D(2020, 12, 31))], "gvkey string, datadate date")
    got = sorted((r.public_date, r.datadate) for r in point_in_time(df, ["gvkey"]).collect())
    first = [d for p, d in got if d == D(2019, 12, 31)]
    assert got[0] == (D(2020, 4, 30), D(2019, 12, 31))
    assert len(first) == 12  # April 2020 .. March 2021; April 2021 belongs to the next statement
    assert got[-1] == (D(2022, 5, 31), D(2020, 12, 31))  # 18 months old excludes June 2022


def test_winsorize_keeps_nulls_and_bounds(spark):
    rows = [(1, float(i)) for i in range(100)] + [(1, None), (2, 5.0)]
    df = spark.createDataFrame(rows, "g int, x double")
    out = winsorize(df, ["g"], ["x"], 0.01, 0.99, suffix="_w").collect()
    xs = np.array([float(i) for i in range(100)])
    lo, hi = np.percentile(xs, 1), np.percentile(xs, 99)
    for r in out:
        if r.x is None:
            assert r.x_w is None
        elif r.g == 1:
            assert r.x_w == pytest.approx(min(max(r.x, lo), hi))
        else:
            assert r.x_w == 5.0


def test_adjusted_skewness_matches_formula(spark):
    rng = np.random.default_rng(3)
    x = rng.exponential(size=30)
    df = spark.createDataFrame([(float(v),) for v in x] + [(None,)], "x double")
    got = df.agg(adjusted_skewness("x")).first()[0]
    n, m, s = len(x), x.mean(), x.std(ddof=1)
    assert got == pytest.approx(n / ((n - 1) * (n - 2)) * (((x - m) / s) ** 3).sum())
    const = spark.createDataFrame([(1.0,)] * 5, "x double").agg(adjusted_skewness("x")).first()[0]
    assert const is None


def test_group_regressions_match_numpy(spark):
    rng = np.random.default_rng(7)
    rows = []
    for g in range(4):
        for _ in range(25):
            x1, x2 = rng.normal(size=2)
            rows.append((g, float(0.5 + x1 - 2 * x2 + rng.normal() * 0.3), float(x1), float(x2)))
    rows.append((0, None, 1.0, 1.0))  # a missing response drops out of the fit
    rows += [(9, 1.0, 2.0, 2.0), (9, 2.0, 2.0, 2.0), (9, 3.0, 2.0, 2.0)]  # constant regressors: singular
    df = spark.createDataFrame(rows, "g int, y double, x1 double, x2 double")
    m = Moments("m", ["y", "x1", "x2"])
    fit = {r.g: r for r in regression(group_sums(df, ["g"], [m]), m).collect()}
    for g in range(4):
        a = np.array([[1, r[2], r[3]] for r in rows if r[0] == g and r[1] is not None])
        y = np.array([r[1] for r in rows if r[0] == g and r[1] is not None])
        b = np.linalg.lstsq(a, y, rcond=None)[0]
        assert [fit[g].m_b1, fit[g].m_b2] == pytest.approx(list(b[1:]), rel=1e-8)
        assert fit[g].m_n == len(y)
        assert fit[g].m_sse == pytest.approx(((y - a @ b) ** 2).sum(), rel=1e-6)
    assert fit[9].m_b1 is None and fit[9].m_sse is None


def test_exact_percentiles_match_numpy_with_and_without_sketch_bracket(spark):
    from panelforge.operators.stats import exact_percentiles
    rng = np.random.default_rng(5)
    rows = [(1, float(v)) for v in rng.normal(size=3000)] + [(2, float(v)) for v in rng.integers(0, 4, size=900)]
    rows += [(3, 7.0), (1, None)]
    df = spark.createDataFrame(rows, "g int, x double")
    ps = [0.001, 0.2, 0.5, 0.999]
    for accuracy in (50, 10000):
        got = {r.g: r for r in exact_percentiles(df, ["g"], "x", ps, ["a", "b", "c", "d"], accuracy=accuracy).collect()}
        for g in (1, 2, 3):
            xs = np.array([r[1] for r in rows if r[0] == g and r[1] is not None])
            want = np.percentile(xs, [p * 100 for p in ps])
            assert [got[g].a, got[g].b, got[g].c, got[g].d] == pytest.approx(list(want), abs=1e-12)
            assert got[g].n == len(xs)


def test_groups_are_sorted_once_and_only_large_ones_are_sketched(spark):
    from panelforge.operators.stats import exact_percentiles
    rng = np.random.default_rng(8)
    xs = {1: rng.normal(size=3000), 2: rng.integers(0, 4, size=900).astype(float), 3: np.array([7.0])}
    df = spark.createDataFrame([(g, float(v)) for g, values in xs.items() for v in values], "g int, x double")
    ps = [0.001, 0.2, 0.5, 0.999]
    whole = exact_percentiles(df, ["g"], "x", ps, ["a", "b", "c", "d"])
    assert "percentile_approx" not in whole._jdf.queryExecution().toString() and "explode" not in whole._jdf.queryExecution().toString()
    for accuracy in (50, 10000):
        mixed = exact_percentiles(df, ["g"], "x", ps, ["a", "b", "c", "d"], accuracy=accuracy, at_once=1000)
        assert "percentile_approx" in mixed._jdf.queryExecution().toString()
        for out in (whole, mixed):
            got = {r.g: r for r in out.collect()}
            assert {g: r.n for g, r in got.items()} == {g: len(v) for g, v in xs.items()}
            for g, v in xs.items():
                assert list(got[g][2:]) == pytest.approx(list(np.percentile(v, [p * 100 for p in ps])), abs=1e-12)


def test_normalize_types_write_panel_and_min_obs(spark):
    import tempfile
    from panelforge.operators.panel import require_min_obs
    from panelforge.sources.tables import normalize_types, write_panel
    raw = spark.createDataFrame([(1004, 10001.0, "2020-01-31", 1.0), (1004, 10001.0, "2021-02-28", None),
                                 (22, 10002.0, "2021-03-31", 2.0)],
                                "gvkey long, permno double, datadate string, x double")
    n = normalize_types(raw)
    assert dict(n.dtypes) == {"gvkey": "string", "permno": "bigint", "datadate": "date", "x": "double"}
    assert sorted(r.gvkey for r in n.collect()) == ["000022", "001004", "001004"]
    path = tempfile.mkdtemp(prefix="panel-") + "/out"
    stored = write_panel(n, path, ["gvkey"], "datadate")
    assert sorted(spark.read.parquet(path).collect()) == sorted(stored.collect()) == sorted(n.collect())
    other = write_panel(n.withColumnRenamed("x", "y"), path + "2", ["gvkey"], "datadate")
    plan = stored.hint("merge").join(other, "gvkey").groupBy("gvkey").count()._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan  # already dealt by the key
    kept = require_min_obs(n, ["gvkey"], "x", 1).collect()
    assert len(kept) == 3
    assert require_min_obs(n, ["gvkey"], "x", 2).count() == 0


def test_clean_high_low_voids_carries_and_shifts(spark):
    from panelforge.plans.daily import clean_high_low
    rows = [  # id, day, close, high, low, split factor, quote-only, volume
        (1, D(2020, 1, 2), 10.0, 11.0, 9.0, 1.0, 0, 100.0),   # good range
        (1, D(2020, 1, 3), 12.0, 12.0, 12.0, 1.0, 0, 100.0),  # flat: carry 9-11, shifted up by 1
        (1, D(2020, 1, 6), 8.0, 9.0, 7.0, 1.0, 1, 100.0),     # quote-only: carry 9-11, shifted down by 1
        (1, D(2020, 1, 7), 10.0, 11.0, 9.5, 1.0, 0, 0.0),     # zero volume: carry 9-11, no shift
        (1, D(2020, 1, 8), 10.0, 90.0, 10.0, 1.0, 0, 10.0),   # high/low 9 > 8: void
        (2, D(2020, 1, 2), 20.0, 44.0, 40.0, 2.0, 0, 5.0),    # split-adjusted by 2
        (2, D(2020, 1, 3), 5.0, 5.0, 5.0, 1.0, 0, 5.0),       # carry 20-22, shifted down to 5-7 (close 5)
    ]
    df = spark.createDataFrame(rows, "id int, date date, prc double, prc_high double, prc_low double, "
                                     "adjfct double, bidask int, tvol double")
    got = {(r.id, r.date): (r.prc_high, r.prc_low) for r in clean_high_low(df).collect()}
    assert got[(1, D(2020, 1, 2))] == (11.0, 9.0)
    assert got[(1, D(2020, 1, 3))] == (12.0, 10.0)
    assert got[(1, D(2020, 1, 6))] == (10.0, 8.0)
    assert got[(1, D(2020, 1, 7))] == (11.0, 9.0)
    assert got[(1, D(2020, 1, 8))] == (None, None)
    assert got[(2, D(2020, 1, 2))] == (22.0, 20.0)
    assert got[(2, D(2020, 1, 3))] == (7.0, 5.0)
