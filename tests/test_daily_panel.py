"""Daily risk statistics and quality composites against NumPy and pandas; the streamed month summary."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pytest
from panelforge.plans.compustat import comp_security_daily
from panelforge.sources.schemas import SCHEMAS
from panelforge.streaming.monthly_prices import run_stream, run_stream_monthly_prices


def ols(y, *xs):
    x = np.column_stack([np.ones(len(y)), *xs])
    b = np.linalg.lstsq(x, y, rcond=None)[0]
    return b, y - x @ b


def test_late_and_repeated_rows_leave_the_month_summary_whole(spark, tmp_path):
    def row(day, close, high, low, volume, split=1.0):
        known = dict(gvkey="001", iid="01", datadate=date(2020, 1, day), prccd=close, prchd=high, prcld=low, cshtrd=volume, ajexdi=split)
        return tuple(known.get(f.name) for f in SCHEMAS["comp_daily"])

    first = [row(3, 10., 11., 9., 100., 2.), row(30, 7., 8., 6., 50.)]
    second = [row(30, 7., 8., 6., 50.), row(31, None, 9., 7., 25.), row(2, 20., 24., 16., None, 2.), row(6, 5., 5., 5., 50., 0.)]
    source, sink, log = (str(tmp_path / p) for p in ("in", "out", "log"))
    for rows in (first, second):
        spark.createDataFrame(rows, SCHEMAS["comp_daily"]).coalesce(1).write.mode("append").parquet(source)
        got = run_stream(spark, source, sink, log).drop("gvkey", "iid", "eom").collect()
    assert [tuple(r) for r in got] == [(5, date(2020, 1, 30), 7., 12., 4.5, 225.)]


def test_prices_stream_from_one_file_or_a_folder_of_files(spark, tmp_path):
    known = dict(gvkey="001", iid="01", datadate=date(2020, 1, 3), prccd=10., cshtrd=5., ajexdi=1.)
    rows = spark.createDataFrame([tuple(known.get(f.name) for f in SCHEMAS["comp_daily"])], SCHEMAS["comp_daily"])
    rows.coalesce(1).write.parquet(str(tmp_path / "folder" / "comp_daily.parquet"))
    (tmp_path / "file").mkdir()
    part, = (tmp_path / "folder" / "comp_daily.parquet").glob("*.parquet")
    (tmp_path / "file" / "comp_daily.parquet").write_bytes(part.read_bytes())
    for kind in ("folder", "file"):
        assert [r.prc for r in run_stream_monthly_prices(spark, str(tmp_path / kind)).collect()] == [10.]


def test_the_daily_file_reads_and_deals_its_prices_once(spark, tmp_path):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    plan = comp_security_daily(spark, str(tmp_path))._jdf.queryExecution().optimizedPlan().toString()
    scans = [line for line in plan.splitlines() if "Relation" in line and "prccd" in line]
    assert len(scans) == 1
