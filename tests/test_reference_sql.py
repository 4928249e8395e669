"""Each job with reference SQL returns the rows DuckDB computes from the same landed tables."""

from __future__ import annotations

import duckdb
import pytest

from dealflow.plans import jobs
from dealflow.plans.reference_sql import reference_queries
from dealflow.streaming import jobs as streaming_jobs
from dealflow.sources.landed import table_path
from tests.compare import assert_same_rows, rows_of
from tests.conftest import data_dir

TABLES = ("board_pages", "deal_items", "order_items", "board_columns", "board_responses")


def job_for(name: str):
    for module in (jobs, streaming_jobs):
        for candidate in (f"{name}_job", name):
            if hasattr(module, candidate):
                return getattr(module, candidate)
    raise KeyError(name)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def landed(request):
    """A folder of landed tables and a DuckDB connection with views over them."""
    folder = data_dir(request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(folder, t)}')")
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", sorted(reference_queries()))
def test_job_matches_reference_sql(name, spark, landed):
    folder, duck = landed
    df = job_for(name)(spark, folder)
    columns = df.columns
    actual = rows_of([r.asDict() for r in df.collect()], columns)
    rel = duck.sql(reference_queries()[name])
    expected_names = rel.columns
    assert [c.lower() for c in expected_names] == [c.lower() for c in columns], f"{name}: columns {columns} vs {expected_names}"
    expected = rows_of([dict(zip(columns, row)) for row in rel.fetchall()], columns)
    assert_same_rows(actual, expected, name)
