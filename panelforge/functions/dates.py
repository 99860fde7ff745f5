"""Calendar arithmetic as native Spark expressions.

Months are handled through a month index `mi = year*12 + month`, so that "k months
earlier" is integer arithmetic that Catalyst can fold and range frames can use.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_end(c) -> Column:
    """Last calendar day of the date's month."""
    return F.last_day(col_(c))


def month_index(c) -> Column:
    """year*12 + month of a date; consecutive months differ by one."""
    c = col_(c)
    return (F.year(c) * 12 + F.month(c)).cast("int")


def month_end_from_index(mi) -> Column:
    """The month end of a month index."""
    mi = col_(mi)
    y = F.floor((mi - 1) / 12).cast("int")
    m = (mi - y * 12).cast("int")
    return F.last_day(F.make_date(y, m, F.lit(1)))


def shift_date(c, n: int | Column, unit: str = "month", align: str | None = None) -> Column:
    """Move a date by n days, months or years; align='end' snaps to the month end (not for days)."""
    c = col_(c)
    n = n if isinstance(n, Column) else F.lit(n)
    if unit == "day":
        return F.date_add(c, n)
    months = n * 12 if unit == "year" else n
    out = F.add_months(c, months)
    if align == "end":
        out = F.last_day(out)
    elif align == "begin":
        out = F.trunc(out, "month")
    return out


def period_gap(start, end, unit: str = "day") -> Column:
    """Days between two dates, or month boundaries crossed (difference of month indices)."""
    if unit == "day":
        return F.datediff(col_(end), col_(start))
    return month_index(end) - month_index(start)
