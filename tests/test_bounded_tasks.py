"""Rows that are sorted by firm or security are dealt into tasks whose number grows with the rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from panelforge.plans.compustat import issue_days
from panelforge.sources import tables
from panelforge.sources.schemas import SCHEMAS

DAY = dt.date(2020, 1, 2)


def tasks(df) -> int:
    return df.select(F.spark_partition_id().alias("task")).distinct().count()


def test_price_rows_of_many_firms_are_not_merged_into_few_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_A_TASK", 4, raising=False)
    prices = []
    for i in range(80):
        known = {"gvkey": f"{i:06}", "iid": "01", "datadate": DAY, "curcdd": "USD", "prccd": 10.0}
        prices.append(tuple(known.get(f.name) for f in SCHEMAS["comp_daily"]))
    for name in ("comp_daily", "comp_annual", "comp_quarterly", "comp_securities", "fx_daily"):
        spark.createDataFrame(prices if name == "comp_daily" else [], SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    days = issue_days(spark, str(tmp_path))
    assert days.count() == 80
    assert tasks(days) > 8
