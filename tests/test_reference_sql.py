"""Every query with reference SQL returns the same rows as DuckDB over the same tables."""

import pytest

from listening_warehouse import jobs
from listening_warehouse.reference_sql import statements

from .oracle import assert_same_rows, duckdb_rows

SQL = statements()
ORDERED = {"top_artists", "top_hours", "top_weekdays", "top_songs", "top_listener_locations",
           "unmatched_play_titles"}


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_query_matches_reference_sql(spark, data_root, name, dataset):
    data_dir = f"{data_root}/{dataset}"
    cols, expected = duckdb_rows(data_dir, SQL[name])
    df = getattr(jobs, name)(spark, data_dir)
    assert df.columns == cols
    assert_same_rows([tuple(r) for r in df.collect()], expected, ordered=name in ORDERED)
