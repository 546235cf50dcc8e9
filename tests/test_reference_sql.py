"""Every job that has reference SQL matches DuckDB on the sf0.01 tables and on the odd tables."""

from __future__ import annotations

import os

import pytest

from shelfline import jobs, oracle
from tests.frames import diff, duck, duck_rows, spark_rows

NAMES = sorted(oracle.SQL_FILES)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, tables_root, name, folder):
    root = os.path.join(tables_root, folder)
    df = getattr(jobs, f"{name}_job")(spark, root)
    got = spark_rows(df)
    want = duck_rows(duck(root), oracle.read_sql(name), df.columns)
    assert got == want, diff(got, want)
