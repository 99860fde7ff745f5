"""Unified security identifiers across the US and global price files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def comp_security_id(gvkey="gvkey", iid="iid") -> Column:
    """Compustat issue id: prefix 3 for global (`W`), 2 for Canadian (`C`), else 1, then the
    6-digit gvkey and the first two characters of iid. 001004/01C gives 200100401."""
    g = F.lpad(F.col(gvkey), 6, "0")
    i = F.col(iid)
    prefix = F.when(i.contains("W"), F.lit("3")).when(i.contains("C"), F.lit("2")).otherwise(F.lit("1"))
    return F.concat(prefix, g, F.substring(i, 1, 2)).cast("long")
