"""Key joins, calendar arithmetic and type normalization on small rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from panelforge.functions.dates import period_gap, shift_date
from panelforge.operators.joins import coalesce_join, filter_by_keys
from panelforge.operators.panel import expand_intervals
from panelforge.sources.tables import normalize_types


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_left_values_win_and_gaps_are_filled(spark):
    a = spark.createDataFrame([(1, 10, "a"), (2, None, "b")], "k int, v int, left_only string")
    b = spark.createDataFrame([(1, 11, 5), (2, 22, 6), (3, 33, 7)], "k int, v int, right_only int")
    assert rows(coalesce_join(a, b, ["k"]), "k") == [(1, 10, "a", 5), (2, 22, "b", 6), (3, 33, None, 7)]


def test_filter_by_keys_keeps_repeats_and_never_multiplies(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k int")
    keys = spark.createDataFrame([(1, "x"), (1, "y"), (None, "z")], "k int, other string")
    assert rows(filter_by_keys(df, keys, ["k"]), "k") == [(1,), (1,)]
    assert rows(filter_by_keys(df, keys, ["k"], keep=False), "k") == [(None,), (2,)]


def test_intervals_include_both_ends(spark):
    df = spark.createDataFrame([(1, date(2020, 2, 28), date(2020, 3, 1)), (2, date(2020, 2, 2), date(2020, 2, 1))], "k int, s date, e date")
    assert rows(expand_intervals(df, "s", "e").select("k", "date"), "date") == [
        (1, date(2020, 2, 28)), (1, date(2020, 2, 29)), (1, date(2020, 3, 1))]
    assert rows(expand_intervals(df, "s", "e", "month").select("k", "date"), "k", "date") == [
        (1, date(2020, 2, 29)), (1, date(2020, 3, 31)), (2, date(2020, 2, 29))]


def test_calendar_shifts_and_gaps(spark):
    d = F.lit(date(2020, 1, 31))
    one = spark.range(1).select(shift_date(d, 1), shift_date(d, -1, "day"), shift_date(d, 1, "year", "begin"), shift_date(d, 13, align="end"),
                                period_gap(d, F.lit(date(2020, 3, 1))), period_gap(d, F.lit(date(2020, 3, 1)), "month"))
    assert tuple(one.first()) == (date(2020, 2, 29), date(2020, 1, 30), date(2021, 1, 1), date(2021, 2, 28), 30, 2)


def test_values_that_do_not_fit_become_null(spark):
    df = spark.createDataFrame([("12", "7", "2020-01-31"), ("n/a", "x", "soon")], "gvkey string, permno string, datadate string")
    assert rows(normalize_types(df), F.col("gvkey").asc_nulls_last()) == [("000012", 7, date(2020, 1, 31)), (None, None, None)]
