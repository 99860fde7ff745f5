"""Panel flags, market returns, composites and ratios against hand-worked or pandas results. All rows are made up."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from panelforge.functions.ids import comp_security_id
from panelforge.plans.compustat import apply_corrections
from panelforge.plans.industry import comp_industry_timeline
from panelforge.plans.us_market import world_market_returns, world_return_cutoffs
from panelforge.plans.world import main_observation

D = dt.date
MAIN = {"common": 1, "primary_sec": 1, "obs_main": 1, "exch_main": 1}


def test_issue_ids(spark):
    rows = spark.createDataFrame([("001004", "01C"), ("1004", "02W"), ("001004", "01")], "gvkey string, iid string")
    assert [r[0] for r in rows.select(comp_security_id()).collect()] == [200100401, 300100402, 100100401]


def test_industry_timeline_cuts_at_every_change_and_keeps_gaps(spark):
    gics = spark.createDataFrame([("1", D(2020, 1, 1), D(2020, 6, 30), 10), ("1", D(2020, 10, 1), D(2020, 12, 31), 20)],
                                 "gvkey string, indfrom date, indthru date, gics int")
    sic = spark.createDataFrame([("1", D(2020, 4, 1), D(2020, 7, 31), 100, 7), ("2", D(2020, 4, 1), D(2020, 4, 1), None, 8)],
                                "gvkey string, datadate date, valid_to date, sic int, naics int")
    got = {tuple(r) for r in comp_industry_timeline(gics, sic).collect()}
    assert got == {("1", D(2020, 1, 1), D(2020, 3, 31), 10, None, None), ("1", D(2020, 4, 1), D(2020, 6, 30), 10, 100, 7),
                   ("1", D(2020, 7, 1), D(2020, 7, 31), None, 100, 7), ("1", D(2020, 8, 1), D(2020, 9, 30), None, None, None),
                   ("1", D(2020, 10, 1), D(2020, 12, 31), 20, None, None), ("2", D(2020, 4, 1), D(2020, 4, 1), None, None, 8)}


def test_of_two_files_the_us_row_is_the_main_observation(spark):
    rows = [(1, "a", 1), (2, "a", 0), (3, "b", 0), (4, None, 1), (5, None, 0)]
    panel = spark.createDataFrame([(i, g, "01", D(2020, 1, 31), s) for i, g, s in rows], "id int, gvkey string, iid string, eom date, source_crsp int")
    assert {r.id: r.obs_main for r in main_observation(panel).collect()} == {1: 1, 2: 0, 3: 1, 4: 1, 5: 1}


def test_known_bad_returns_are_removed(spark):
    df = spark.createDataFrame([("a", "01", D(2020, 1, 31), 0.1, 1.0), ("a", "01", D(2020, 2, 29), 0.2, 2.0)], "gvkey string, iid string, eom date, ret double, prc double")
    got = {(r.eom.month, r.ret, r.prc) for r in apply_corrections(df, [("a", "01", "2020-01-31")]).collect()}
    assert got == {(1, None, 1.0), (2, 0.2, 2.0)}


@pytest.mark.parametrize("freq", ["m", "d"])
def test_country_market_returns_equal_pandas(spark, freq):
    r = np.random.default_rng(9)
    days = [D(2020, 1, 31), D(2020, 2, 29), D(2020, 3, 31)] if freq == "m" else [D(2020, 1, 6), D(2020, 1, 7), D(2020, 1, 30)]
    ids = range(40)
    df = pd.DataFrame([(i, "USA" if i % 2 else "DEU", i % 2, d, k) for i in ids for k, d in enumerate(days)], columns=["id", "excntry", "source_crsp", "date", "k"])
    n = len(df)
    df = df.assign(eom=[(pd.Timestamp(d) + pd.offsets.MonthEnd(0)).date() for d in df.date], me=r.uniform(1, 9, n), dolvol=1.0, ret=r.standard_t(2, n) / 10, **MAIN)
    df = df.assign(ret_local=df.ret, ret_exc=df.ret - 0.001, ret_lag_dif=1, common=(df.id % 5 > 0).astype(int))
    panel, p = spark.createDataFrame(df.drop(columns="k")), "eom" if freq == "m" else "date"
    got = world_market_returns(panel, world_return_cutoffs(panel, freq), freq).toPandas().set_index(["excntry", p])

    main = df[df.common == 1]
    low, high = (main.groupby(p).ret.quantile(q) for q in (0.001, 0.999))
    df["w"] = df.groupby("id").me.shift()
    if freq == "d":
        df.loc[df.k == 2, "w"] = np.nan  # the previous row is over 14 days old
    df["x"] = np.where(df.source_crsp == 1, df.ret, df.ret.clip(df[p].map(low), df[p].map(high)))
    kept = df[(df.common == 1) & df.w.notna()]
    assert len(got) == kept.groupby(["excntry", p]).ngroups
    for key, g in kept.groupby(["excntry", p]):
        assert (got.loc[key, "stocks"], got.loc[key, "mkt_vw"], got.loc[key, "mkt_ew"]) == pytest.approx((len(g), np.average(g.x, weights=g.w), g.x.mean()))
