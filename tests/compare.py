"""Row-by-row comparison of a Spark result with a DuckDB result over the same raw tables."""

from __future__ import annotations

import glob
import importlib
import os

import duckdb
import numpy as np
import pandas as pd

PLAN_MODULES = ["crsp", "fx", "compustat", "industry", "us_market", "monthly", "daily", "accounting",
                "ingest_jobs", "world", "daily_risk", "monthly_risk", "portfolios", "scores", "panel_jobs"]


def query_function(name: str):
    """The library job of a query: `run_<name>` in one of the plan modules or the streaming package."""
    for m in PLAN_MODULES:
        try:
            mod = importlib.import_module(f"panelforge.plans.{m}")
        except ImportError:
            continue
        if hasattr(mod, f"run_{name}"):
            return getattr(mod, f"run_{name}")
    mod = importlib.import_module("panelforge.streaming.monthly_prices")
    return getattr(mod, f"run_{name}")


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for f in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(f)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con.execute(sql).df()


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = {}
    for c in df.columns:
        s = df[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            out[c] = pd.to_datetime(s).dt.strftime("%Y-%m-%d").where(s.notna(), None)
        elif s.dtype == object and s.dropna().map(lambda v: hasattr(v, "isoformat")).all() and s.notna().any():
            out[c] = s.map(lambda v: None if v is None or v is pd.NaT else v.isoformat()[:10])
        elif pd.api.types.is_bool_dtype(s) or pd.api.types.is_numeric_dtype(s):
            out[c] = pd.to_numeric(s, errors="coerce").astype("float64")
        else:
            out[c] = s.astype(object).where(s.notna(), None)
    return pd.DataFrame(out)


def assert_same(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, rtol: float = 1e-6, atol: float = 1e-9):
    assert list(spark_pdf.columns) == list(duck_pdf.columns), (list(spark_pdf.columns), list(duck_pdf.columns))
    a, b = _normalize(spark_pdf), _normalize(duck_pdf)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    cols = list(a.columns)
    a = a.sort_values(cols, na_position="last", kind="mergesort").reset_index(drop=True)
    b = b.sort_values(cols, na_position="last", kind="mergesort").reset_index(drop=True)
    for c in cols:
        x, y = a[c], b[c]
        if x.dtype == "float64" and y.dtype == "float64":
            ok = np.isclose(x.to_numpy(), y.to_numpy(), rtol=rtol, atol=atol, equal_nan=True)
        else:
            ok = np.array([(p is None and q is None) or p == q for p, q in zip(x, y)])
        if not ok.all():
            i = int(np.argmin(ok))
            raise AssertionError(f"column {c} differs at row {i}: spark={a.iloc[i].to_dict()} "
                                 f"duckdb={b.iloc[i].to_dict()} ({int((~ok).sum())} rows differ)")
