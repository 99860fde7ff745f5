"""Approximate sketches stay within their error bounds; stored tables survive reruns and restarts."""

from __future__ import annotations

import datetime as dt
import math
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelforge.plans.compustat import stored_index_returns
from panelforge.plans.ingest_jobs import approx_distinct_issues, run_approx_return_percentiles
from panelforge.session import stored
from panelforge.sources.ingest import MergeTable, ingest_table, split_by_year
from panelforge.sources.tables import read_source, write_panel

from .conftest import data_dir


def test_approx_return_percentiles_within_rank_bound(spark):
    base = data_dir("sf0.01")
    got = run_approx_return_percentiles(spark, base).toPandas().set_index("datadate")
    r = stored_index_returns(spark, base).filter(F.col("ret").isNotNull()).select("datadate", "ret").toPandas()
    for day, grp in r.groupby("datadate"):
        xs = sorted(grp["ret"])
        n = len(xs)
        row = got.loc[day]
        assert row["n"] == n
        for p, col in ((0.01, "p01"), (0.5, "p50"), (0.99, "p99")):
            target = math.ceil(p * n)
            v = row[col]
            lo = sum(1 for x in xs if x < v) + 1
            hi = sum(1 for x in xs if x <= v)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (day, col)


def test_approx_distinct_issues_exact_on_small_groups_and_close_on_large(spark):
    # Made-up issues for the test: one large exchange-year and one small one.
    rows = [("%06d" % i, "01", 7, pd.Timestamp("2020-01-02").date()) for i in range(3000)]
    rows += [("000001", "01", 8, pd.Timestamp("2020-01-02").date())] * 3 + [("000002", "01", 8, pd.Timestamp("2020-05-02").date())]
    df = spark.createDataFrame(rows, "gvkey string, iid string, exchg int, datadate date")
    got = {r.exchg: r.issues for r in approx_distinct_issues(df).collect()}
    assert got[8] == 2
    assert abs(got[7] - 3000) <= 0.05 * 3000


def test_ingest_skips_existing_target_unless_update(spark):
    base = data_dir("odd")
    path = tempfile.mkdtemp(prefix="ingest-") + "/comp_daily"
    raw = read_source(spark, base, "comp_daily")
    first = ingest_table(raw, path).count()
    assert first == raw.distinct().count()
    again = ingest_table(raw.limit(5), path).count()
    assert again == first
    replaced = ingest_table(raw.limit(5), path, update=True).count()
    assert replaced <= 5


def test_incremental_merge_restarts_without_duplicates(spark):
    base = data_dir("odd")
    root = tempfile.mkdtemp(prefix="merge-")
    raw = read_source(spark, base, "comp_daily")
    keys = ["gvkey", "iid", "datadate"]
    deliveries = split_by_year(raw, "datadate")
    # A run that stops after the first two deliveries, then a fresh process resumes.
    MergeTable(spark, root, keys).run(deliveries[:2])
    resumed = MergeTable(spark, root, keys).run(deliveries).count()
    # Re-applying an already applied delivery changes nothing.
    table = MergeTable(spark, root, keys)
    table.apply(deliveries[0][1], deliveries[0][0])
    again = table.read()
    want = raw.distinct().count()
    assert resumed == want
    assert again.count() == want
    assert again.select(*keys).distinct().count() == want


def test_a_failed_write_can_be_tried_again(spark, tmp_path):
    panel = spark.createDataFrame([("a", dt.date(2020, 1, 31), 1.0)], "id string, eom date, x double")
    broken = panel.withColumn("x", F.raise_error(F.lit("no value")).cast("double"))
    keep = lambda df: stored(spark, "retried", str(tmp_path), lambda: df, lambda d, path: write_panel(d, path, ["id"], "eom"))
    with pytest.raises(Exception, match="no value"):
        keep(broken).collect()
    assert keep(panel).collect() == keep(broken).collect() == panel.collect()
