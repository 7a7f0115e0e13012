"""Each job against its DuckDB restatement, over the sample and odd tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from cuvee.plans import jobs
from cuvee.plans.oracle import oracle_statements

TABLES = ("export_files", "erp_export", "link_export", "web_export", "expected_figures")
STATEMENTS = oracle_statements()


def _norm(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 6)
    if hasattr(value, "isoformat"):
        return value.isoformat()
    return value


def _rows(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    yield path, con
    con.close()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_statement(spark, folder, name):
    path, con = folder
    expected = con.execute(STATEMENTS[name]).fetchall()
    columns = [d[0] for d in con.description]
    df = getattr(jobs, name)(spark, path)
    assert df.columns == columns
    assert _rows(df.collect()) == _rows(expected)
