"""Shared fixtures: one local Spark session and the table folders named by TEST_DATA_DIR."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from panelforge.session import build_session


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="panelforge-tests-")
    s = build_session("local[4]", 4, app="panelforge-tests",
                      extra={"spark.checkpoint.dir": scratch + "/checkpoints",
                             "spark.sql.warehouse.dir": scratch + "/warehouse"})
    yield s
    s.stop()
