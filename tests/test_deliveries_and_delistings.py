"""Hand-worked cases: stored deliveries, failed issues, factor weights and rows without a match. All rows are made up."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from panelforge.operators.joins import interval_join
from panelforge.plans.compustat import comp_security_monthly, delisting_series
from panelforge.plans.daily import with_zero_obs
from panelforge.plans.accounting import point_in_time
from panelforge.plans.ingest_jobs import audited_prices, run_incremental_daily_merge
from panelforge.plans.monthly import implied_dividends
from panelforge.plans.world import stored_world_monthly
from panelforge.sources.increments import KeyedResult
from panelforge.sources.ingest import MergeTable
from panelforge.sources.schemas import SCHEMAS

from .conftest import data_dir

D = dt.date


def test_delivery_ids_stay_text_and_old_deliveries_stay_old(spark):
    root = tempfile.mkdtemp(prefix="merge-")
    rows = lambda *x: spark.createDataFrame(list(x), "k string, v int")
    first, second = rows(("a", 1), ("b", 1)), rows(("b", 2), ("c", 2))
    MergeTable(spark, root, ["k"]).run([("001", first)])
    table = MergeTable(spark, root, ["k"])
    assert dict(table.run([("001", first), ("002", second)]).collect()) == {"a": 1, "b": 2, "c": 2}
    table.apply(first, "001")
    assert dict(table.read().collect()) == {"a": 1, "b": 2, "c": 2}


def test_a_grown_year_is_applied_again(spark, tmp_path):
    def row(day, close):
        known = dict(gvkey="000001", iid="01", datadate=day, prccd=close, cshtrd=5.0, curcdd="USD")
        return tuple(known.get(f.name) for f in SCHEMAS["comp_daily"])

    def deliver(*rows):
        spark.createDataFrame(rows, SCHEMAS["comp_daily"]).write.mode("append").parquet(f"{tmp_path}/comp_daily.parquet")
        return {(r.datadate, r.prccd) for r in run_incremental_daily_merge(spark, str(tmp_path)).collect()}

    first, second, late = row(D(2020, 5, 4), 1.0), row(D(2021, 5, 4), 2.0), row(D(2020, 5, 5), 3.0)
    assert deliver(first, first, second) == {(D(2020, 5, 4), 1.0), (D(2021, 5, 4), 2.0)}
    assert deliver(late) == {(D(2020, 5, 4), 1.0), (D(2020, 5, 5), 3.0), (D(2021, 5, 4), 2.0)}


def test_deliveries_without_changes_are_not_applied_again(spark, monkeypatch):
    rows = spark.createDataFrame([("a", 1), ("b", 1)], "k string, v int")
    table = MergeTable(spark, tempfile.mkdtemp(prefix="merge-"), ["k"])
    table.run([("1", rows), ("2", rows.where("false"))])
    monkeypatch.setattr(table, "apply", lambda *a: pytest.fail("applied again"))
    assert table.run([("1", rows.orderBy(F.desc("k"))), ("2", rows.where("false"))]).count() == 2


def test_only_changed_firms_are_computed_again(spark, tmp_path):
    statements = lambda *rows: spark.createDataFrame(rows, "gvkey string, datadate date, at double")
    seen = []

    def compute(rows):
        seen.append({r.gvkey for r in rows.collect()})
        return point_in_time(rows, ["gvkey"])

    def refresh(rows):
        got = KeyedResult(spark, str(tmp_path / "accounts"), ["gvkey"], compute).refresh(rows).collect()
        assert {tuple(sorted(r.asDict().items())) for r in got} == {tuple(sorted(r.asDict().items())) for r in point_in_time(rows, ["gvkey"]).collect()}

    a, b, c = ("a", D(2019, 12, 31), 1.0), ("b", D(2019, 12, 31), 2.0), ("c", D(2019, 12, 31), 3.0)
    late = ("a", D(2020, 12, 31), 4.0)
    refresh(statements(a, b, c))
    refresh(statements(c, b, a))
    refresh(statements(a, late, b))  # a late statement, and a firm that has gone
    refresh(statements(a, late, b, c))
    assert seen == [{"a", "b", "c"}, {"a"}, {"c"}]


def test_a_jump_that_the_next_day_takes_back_is_set_aside(spark):
    days = [(D(2020, 1, d), p, r) for d, p, r in ((1, 10.0, None), (2, 100.0, 9.0), (3, 10.0, -0.9), (6, 60.0, 5.0), (7, 66.0, 0.1))]
    prices = spark.createDataFrame([("1", "01", d, "USD", p, p, p, 1.0, 1.0, None) for d, p, _ in days],
                                   "gvkey string, iid string, datadate date, curcdd string, prccd double, prchd double, prcld double, ajexdi double, trfd double, qunit double")
    returns = spark.createDataFrame([("1", "01", d, r) for d, _, r in days], "gvkey string, iid string, datadate date, ret_local double")
    rates = spark.createDataFrame([("USD", d, 1.0) for d, _, _ in days[:4]], "curcdd string, date date, fx double")
    got = {r.datadate.day: r.failed for r in audited_prices(prices, rates, returns).collect()}
    assert got == {1: [], 2: ["reversal"], 3: ["reversal"], 6: [], 7: ["rate"]}


def test_month_of_a_failure_compounds_its_loss(spark):
    days = [(D(2020, 1, 31), 10.0), (D(2020, 2, 14), 9.0), (D(2020, 2, 28), 8.0), (D(2020, 3, 2), 8.0)]
    rets = spark.createDataFrame([("1", "01", d, p, p, "EUR", p / q - 1, p / q - 1) for (d, p), (_, q) in zip(days[1:], days)]
                                 + [("1", "01", *days[0], 10.0, "EUR", None, None)],
                                 "gvkey string, iid string, datadate date, ri double, ri_local double, curcdd string, ret double, ret_local double")
    securities = spark.createDataFrame([("1", "01", "I", "02")], "gvkey string, iid string, secstat string, dlrsni string")
    columns = ["prc", "prc_local", "me", "shares", "fx", "adjfct", "prc_high", "prc_low", "tvol", "dolvol", "div_tot", "div_cash", "div_spc"]
    daily = rets.select("gvkey", "iid", "datadate", F.last_day("datadate").alias("eom"), *[F.lit(1.0).alias(c) for c in columns],
                        F.lit("EUR").alias("curcd"), F.lit(10).alias("prcstd"), F.lit("DEU").alias("excntry"), F.lit("0").alias("tpci"),
                        *[F.lit(1).alias(c) for c in ("exch_main", "common", "primary_sec", "bidask", "exchg", "id")])
    daily = daily.withColumn("prc", F.day("datadate") / 1.0)  # above the reported range, and different each day
    months = {r.eom: r for r in comp_security_monthly(daily, delisting_series(rets, securities)).collect()}
    assert (months[D(2020, 2, 29)].prc_high, months[D(2020, 2, 29)].prc_low) == (28.0, 1.0)
    got = {m: r.ret for m, r in months.items()}
    assert got[D(2020, 1, 31)] is None
    assert got[D(2020, 2, 29)] == pytest.approx(0.8 * 0.7 - 1)


def test_us_shares_are_in_millions(spark):
    rows = stored_world_monthly(spark, data_dir("sf0.01")).where("source_crsp = 1 and me > 0")
    assert rows.where(F.abs(F.col("prc") * F.col("shares") / F.col("me") - 1) > 1e-9).count() == 0
    assert rows.count() > 0


def test_rows_without_a_key_survive_an_interval_join(spark):
    facts = spark.createDataFrame([("a", D(2020, 1, 5)), (None, D(2020, 1, 5)), (None, D(2020, 1, 6)), ("a", D(2021, 1, 1))], "k string, d date")
    spells = spark.createDataFrame([("a", D(2020, 1, 1), D(2020, 12, 31), 7), (None, D(2020, 1, 1), None, 8)], "h string, s date, e date, v int")
    got = interval_join(facts, spells, [("k", "h")], "d", "s", "e", ["v"])
    assert got.columns == ["k", "d", "v"]
    assert sorted((r.k or "", r.v or 0) for r in got.collect()) == [("", 0), ("", 0), ("a", 0), ("a", 7)]


def test_months_without_returns_and_zero_factors(spark):
    days = spark.createDataFrame([(1, D(2020, 1, 31), None), (2, D(2020, 1, 31), 0.0)], "permno int, eom date, ret double")
    assert {r.permno: r.zero_obs for r in with_zero_obs(days).collect()} == {1: 0, 2: 1}
    months = spark.createDataFrame([(1, D(2020, m, 28), 0.1, 0.0, 10.0, f) for m, f in ((1, 1.0), (2, 0.0), (3, 1.0))],
                                   "permno int, date date, ret double, retx double, prc double, cfacshr double")
    assert [r.div_tot for r in implied_dividends(months).orderBy("date").collect()] == [None, None, 0.0]
