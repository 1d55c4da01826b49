"""Every job with a DuckDB statement of its result is compared with it, row
for row, on the smallest scale and on the copy with nulls and repeats."""

from __future__ import annotations

import os

import pytest

from oracle import compare, duckdb_connection
from taxomatch.plans import jobs
from taxomatch.plans.reference_sql import ORACLES

NAMES = sorted(n for n in ORACLES if hasattr(jobs, n))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


@pytest.fixture(scope="module")
def con(folder):
    return duckdb_connection(folder)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_oracle(spark, folder, con, name):
    df = getattr(jobs, name)(spark, folder)
    missing, extra = compare(df, con, ORACLES[name])
    assert not missing and not extra, (name, list(missing)[:3], list(extra)[:3])
