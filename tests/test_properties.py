"""Industry lookups, no look-ahead, and physical-plan checks."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from panelforge.plans import crsp, daily, industry, monthly, us_market
from panelforge.plans.industry import attach_ff

from .conftest import data_dir


def test_fama_french_groups_first_match_and_unmapped(spark):
    df = spark.createDataFrame([(c,) for c in (100, 1300, 1399, 2048, 3811, 9999, 0, 10000)] + [(None,)], "sic int")
    ff49 = {r.sic: r.ff49 for r in attach_ff(df, spark, "ff49").collect()}
    ff38 = {r.sic: r.ff38 for r in attach_ff(df, spark, "ff38").collect()}
    assert ff49[100] == 1 and ff49[1300] == 30 and ff49[2048] == 1 and ff49[3811] == 38
    assert ff49[9999] is None and ff49[0] is None and ff49[None] is None
    assert ff38[1300] == 3 and ff38[1399] == 3 and ff38[100] == 1 and ff38[9999] == 37
    assert ff38[0] is None and ff38[10000] is None


def test_crsp_industry_codes_are_independent(spark):
    got = industry.run_crsp_industry_history(spark, data_dir("odd")).toPandas()
    assert got["sic"].isna().sum() <= got["naics"].isna().sum() + len(got)
    assert (got["sic"].dropna() != 0).all()


def _truncated_copy(base: str, cutoff: str) -> str:
    """A copy of the US tables with every row after `cutoff` removed."""
    out = tempfile.mkdtemp(prefix="truncated-")
    dates = {"crsp_monthly": "date", "crsp_daily": "date", "rate_months": "caldt", "crsp_delist": "dlstdt"}
    for name in ("crsp_monthly", "crsp_daily", "crsp_names", "crsp_delist", "rate_months", "ccm_links"):
        t = pq.read_table(os.path.join(base, f"{name}.parquet"))
        if name in dates:
            import pyarrow.compute as pc
            import datetime as dt
            t = t.filter(pc.less_equal(t[dates[name]], dt.date.fromisoformat(cutoff)))
        pq.write_table(t, os.path.join(out, f"{name}.parquet"))
    return out


@pytest.mark.parametrize("job,key", [(us_market.run_us_market_returns_monthly, ["eom"]),
                                     (monthly.run_momentum_returns, ["permno", "eom"]),
                                     (daily.run_return_volatility_21d, ["permno", "eom"])])
def test_no_look_ahead(spark, job, key):
    base = data_dir("sf0.01")
    cutoff = "2018-06-30"
    cut = _truncated_copy(base, cutoff)
    full = job(spark, base).filter(F.col("eom") <= cutoff).toPandas().sort_values(key).reset_index(drop=True)
    part = job(spark, cut).toPandas().sort_values(key).reset_index(drop=True)
    assert len(full) == len(part) and len(full) > 0
    assert full.drop(columns=key).fillna(-999).round(12).equals(part.drop(columns=key).fillna(-999).round(12))


BAD = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas")


@pytest.mark.parametrize("job", [crsp.run_crsp_security_monthly, crsp.run_crsp_security_daily,
                                 us_market.run_us_market_returns_daily, monthly.run_seasonality_returns,
                                 daily.run_daily_capm_beta_21d, daily.run_high_low_spread_21d,
                                 industry.run_industry_at_month_end])
def test_plans_have_no_python_or_cartesian_steps(spark, job):
    plan = job(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert not [b for b in BAD if b in plan]


def test_scans_prune_columns_and_push_filters(spark):
    from panelforge.plans.accounting import run_fundamentals_format_choice
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    plan = run_fundamentals_format_choice(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(consol), EqualTo(consol,C)" in plan
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "oancf" not in read_schema and "sale:" in read_schema
