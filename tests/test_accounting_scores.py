"""Accounting ratios and scores against worked values of made-up firms."""

from __future__ import annotations

from datetime import date
from math import log

import numpy as np
import pytest

from panelforge.functions.dates import month_index
from panelforge.plans.scores import (ANNUAL_GRID_ITEMS, annual_volatility, by_month, characteristics, combine_annual_quarterly,
                                     earnings_surprise)

YEARS = {
    2017: dict(at=90., lt=55., act=35., lct=18., re=6., ebitda=15., sale=70., cogs=45., ni=5., ib=5., pi=7., dp=4., dlc=5., dltt=14., seq=35.,
               che=9., oancf=7., sstk=0., ppent=28., dvt=1., me_fiscal=120.),
    2018: dict(at=100., lt=60., act=40., lct=20., re=10., ebitda=18., sale=80., cogs=50., ni=6., ib=6., pi=8., dp=4., dlc=5., dltt=15., seq=40.,
               che=10., oancf=9., sstk=0., ppent=30., dvt=2., me_fiscal=150.),
    2019: dict(at=120., lt=66., act=55., lct=25., re=15., ebitda=24., sale=100., cogs=60., ni=9., ib=9., pi=12., dp=5., dlc=6., dltt=17., seq=54.,
               che=12., oancf=13., sstk=0., ppent=36., dvt=3., me_fiscal=200.),
}


def statements(spark, firms: dict[str, dict[int, dict]]):
    rows = [(firm, date(year, 12, 31), "USD", *[items.get(c) for c in ANNUAL_GRID_ITEMS])
            for firm, years in firms.items() for year, items in years.items()]
    schema = "gvkey string, datadate date, curcd string, " + ", ".join(f"`{c}` double" for c in ANNUAL_GRID_ITEMS)
    return by_month(spark.createDataFrame(rows, schema), ANNUAL_GRID_ITEMS)


@pytest.fixture(scope="module")
def firms(spark):
    weak = YEARS | {2019: YEARS[2019] | dict(sstk=4., oancf=-1.)}
    gap = {y: YEARS[y] for y in (2017, 2019)}
    empty = {2019: {}}
    rows = characteristics(statements(spark, {"sound": YEARS, "weak": weak, "gap": gap, "empty": empty})).collect()
    return {(r.gvkey, r.datadate.year): r.asDict() for r in rows}


def equity_duration(roe, growth, book, market):
    value = weighted = 0.0
    for t in range(1, 11):
        roe, growth = 0.12 + 0.57 * (roe - 0.12), 0.06 + 0.24 * (growth - 0.06)
        paid = book * (roe - growth) / 1.12 ** t
        value, weighted, book = value + paid, weighted + t * paid, book * (1 + growth)
    return weighted / market + (10 + 1.12 / 0.12) * (1 - value / market)


def test_scores(firms):
    roe = 9 / 47
    want = {
        "z_score": (1.2 * 30 + 1.4 * 15 + 3.3 * 24 + 100) / 120 + 0.6 * 200 / 66,
        "o_score": -1.32 - 0.407 * log(120) + 6.03 * 23 / 120 - 1.43 * 30 / 120 + 0.076 * 25 / 55 - 2.37 * 9 / 120 - 1.83 * 17 / 66 - 0.52 * 3 / 15,
        "f_score": 9,
        "kz_index": (-1.002 * 14 - 39.368 * 3 - 1.315 * 12) / 30 + 0.283 * 266 / 120 + 3.139 * 23 / 77,
        "intrinsic_value": 54 + (roe - 0.12) / 1.12 * 54 + (roe - 0.12) / (1.12 * 0.12) * (1 + 2 / 3 * roe) * 54,
        "eq_dur": equity_duration(9 / 40, 0.25, 54, 200),
    }
    assert {c: firms["sound", 2019][c] for c in want} == pytest.approx(want)
    assert firms["weak", 2019]["f_score"] == 6
    assert firms["sound", 2018]["f_score"] is None  # its return on assets a year earlier isn't known


def test_one_ratio_of_each_family(firms):
    want = {"gp_at": 40 / 120, "ebitda_sale": 0.24, "ni_be": 9 / 54, "ocf_at": 13 / 120, "debt_at": 23 / 120, "cash_at": 0.1, "div_ni": 3 / 9,
            "oaccruals_at": -4 / 120, "fcf_ocf": None, "ca_cl": 2.2, "at_be": 120 / 54, "at_gr1": 0.2, "sale_gr1": 0.25, "at_turnover": 100 / 110,
            "gp_atl1": 0.4, "nwc_at": 30 / 120, "aliq_at": 0.7675, "aliq_mat": 76.75 / 210, "assets": 120, "book_equity": 54}
    got = firms["sound", 2019]
    assert {c: got[c] for c in want} == pytest.approx(want)


def test_a_missing_year_is_never_replaced_by_an_older_one(firms):
    assert firms["gap", 2019]["at_gr1"] is None and firms["gap", 2019]["f_score"] is None
    assert firms["gap", 2019]["gp_at"] == pytest.approx(1 / 3)
    assert all(firms["empty", 2019][c] is None for c in ("z_score", "o_score", "kz_index", "gp_at", "at_gr1"))


def test_earnings_persistence(spark):
    income = [5., 6., 4., 7., 9., 8., 12.]
    c = characteristics(statements(spark, {"x": {2010 + i: YEARS[2018] | dict(ib=v) for i, v in enumerate(income)}}))
    got = {r.datadate.year: r for r in annual_volatility(c).select("datadate", "ni_ar1", "ni_ivol").collect()}
    y, x = np.array(income[2:]) / 100, np.array(income[1:-1]) / 100
    slope, level = np.polyfit(x, y, 1)
    assert got[2016].ni_ar1 == pytest.approx(slope)
    assert got[2016].ni_ivol == pytest.approx(np.sqrt(((y - level - slope * x) ** 2).sum() / 3))
    assert got[2014].ni_ar1 is None


def test_earnings_surprise(spark):
    income = np.array([1., 2., 3., 4., 2., 4., 3., 6., 5., 5., 4., 7., 6., 9., 8., 12.])
    rows = [("x", date(2015 + i // 4, 3 * (i % 4) + 3, 28), float(v), None) for i, v in enumerate(income)]
    q = spark.createDataFrame(rows, "gvkey string, datadate date, ni_qtr double, sale_qtr double").withColumn("mi", month_index("datadate"))
    last = earnings_surprise(q).orderBy("mi").collect()[-1]
    change = income[4:] - income[:-4]
    assert last.niq_su == pytest.approx((change[-1] - change[-9:-1].mean()) / change[-9:-1].std(ddof=1))
    assert last.saleq_su is None and last.ni_inc8q == 8


def test_the_newer_public_statement_wins_and_fills_gaps(spark):
    schema = "gvkey string, datadate date, a double, b double"
    annual = spark.createDataFrame([("x", date(2019, 12, 31), 1., None), ("y", date(2019, 12, 31), 1., 2.)], schema)
    quarterly = spark.createDataFrame([("x", date(2019, 12, 31), 3., 4.), ("x", date(2020, 3, 31), 5., None), ("x", date(2020, 6, 30), None, 7.)], schema)
    got = {(r.gvkey, r.public_date.year, r.public_date.month): (r.a, r.b) for r in combine_annual_quarterly(annual, quarterly, ["a", "b"]).collect()}
    assert len(got) == 28  # 14 months each, from four months after the year's end
    assert got["x", 2020, 4] == (1., 4.)   # equally old: only the gap is filled
    assert got["x", 2020, 7] == (5., None)  # the first quarter is public in July
    assert got["x", 2020, 10] == (1., 7.)
    assert got["y", 2020, 4] == got["y", 2021, 5] == (1., 2.)
