"""Each query with a DuckDB statement returns exactly the statement's rows."""

import pytest

from starmart.plans import analytics, ingest, jobs, quality, reports, warehouse
from starmart.plans.expected import expected_sql

from conftest import duckdb_rows, normalized, sample

QUERIES = {
    name: getattr(module, name)
    for module in (analytics, ingest, jobs, quality, reports, warehouse)
    for name in dir(module)
    if name in expected_sql()
}


@pytest.mark.parametrize("name", sorted(expected_sql()))
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, name, sf):
    tables = sample(sf)
    df = QUERIES[name](spark, tables)
    cols, expected = duckdb_rows(expected_sql()[name], tables)
    assert df.columns == cols
    got = normalized(tuple(r) for r in df.collect())
    assert got == normalized(expected)
