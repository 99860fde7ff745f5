"""Hand-worked and brute-force cases of merged prices, flags, vendor comparison and market characteristics. All rows are made up."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from panelforge.plans.compustat import comp_security_monthly, primary_issue, stored_index_returns
from panelforge.sources.schemas import SCHEMAS

D = dt.date


def table(spark, name, *rows):
    """Rows of a raw table given as dicts; other columns are NULL."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def test_stored_returns_leave_the_other_price_columns_out(spark, tmp_path):
    day = {"gvkey": "000001", "iid": "01W", "curcdd": "USD", "prcstd": 10, "ajexdi": 1.0, "trfd": 1.0}
    days = [day | {"datadate": D(2020, 1, d), "prccd": p} for d, p in ((2, 10.0), (2, 10.0), (3, 15.0))]
    rates = [{"fromcurd": "GBP", "tocurd": "USD", "datadate": D(2020, 1, d), "exratd": 1.3} for d in (2, 3)]
    for name, rows in (("comp_daily", days), ("fx_daily", rates)):
        table(spark, name, *rows).write.parquet(str(tmp_path / f"{name}.parquet"))
    got = stored_index_returns(spark, str(tmp_path))
    assert got.columns == ["gvkey", "iid", "datadate", "curcdd", "ri", "ri_local", "ret", "ret_local", "ret_lag_dif"]
    assert [r.ret for r in got.orderBy("datadate").collect()] == [None, 0.5]


def test_dated_history_decides_the_primary_issue_before_the_header(spark):
    rows = spark.createDataFrame([("a", i, D(y, 6, 30)) for i in ("01", "02", "03") for y in (2019, 2021)] + [("b", "01", D(2020, 1, 1))],
                                 "gvkey string, iid string, datadate date")
    history = table(spark, "comp_primary", {"gvkey": "a", "item": "PRIHISTUSA", "itemvalue": "01", "effdate": D(2020, 1, 1)})
    company = table(spark, "comp_company", {"gvkey": "a", "priusa": "02", "prirow": "03"})
    got = {(r.gvkey, r.iid, r.datadate.year): r.primary_sec for r in primary_issue(rows, history, company).collect()}
    assert got == {("a", "01", 2019): 0, ("a", "02", 2019): 1, ("a", "03", 2019): 1,
                   ("a", "01", 2021): 1, ("a", "02", 2021): 0, ("a", "03", 2021): 1, ("b", "01", 2020): 0}
