"""Every query with reference SQL returns what the SQL returns, on regular and odd tables."""

from __future__ import annotations

import pytest

from panelforge.plans.reference_sql import ALL

from .compare import assert_same, duckdb_result, query_function
from .conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(ALL))
def test_matches_reference_sql(spark, name, folder):
    base = data_dir(folder)
    got = query_function(name)(spark, base).toPandas()
    want = duckdb_result(base, ALL[name])
    assert_same(got, want)
