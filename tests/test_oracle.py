"""Each query over the sf0.01 tables against its SQL run by DuckDB."""

import pytest
from oracle import diff, duckdb_rows, sql_for

from vialake.plans import enrich

QUERIES = {
    "nearest_locality_distance": enrich.nearest_locality_distance_from_tables,
    "trip_crow_distance": enrich.trip_crow_distance_from_tables,
    "locality_label": enrich.locality_label_from_tables,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_sql(spark, sf001, name):
    rows = QUERIES[name](spark, sf001).collect()
    _, ref = duckdb_rows(sf001, sql_for(name))
    assert diff(rows, ref) == ""
