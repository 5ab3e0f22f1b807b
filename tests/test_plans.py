"""Physical plans: no Python in the star and report jobs, no cartesian products, pruned scans."""

import contextlib
import io

import pytest

from listening_warehouse import jobs


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


JVM_ONLY = ["songplays_fact", "users_dimension", "artists_dimension", "time_dimension", "table_row_counts",
            "top_artists", "top_hours", "top_weekdays", "daily_traffic", "sessionize_by_inactivity",
            "user_level_history", "merge_user_dimension"]


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_python_and_no_cartesian_product(spark, sf001, name):
    text = plan(getattr(jobs, name)(spark, sf001))
    for operator in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert operator not in text, f"{name} plans {operator}"


def test_top_hours_reads_only_the_columns_it_needs(spark, sf001):
    text = plan(jobs.top_hours(spark, sf001))
    schemas = [part.split("]")[0] for part in text.split("ReadSchema: struct<")[1:]]
    assert schemas, text
    for read in schemas:
        assert "userAgent" not in read and "firstName" not in read


def test_no_single_partition_exchange_over_events(spark, sf001):
    for name in ("songplays_fact", "sessionize_by_inactivity", "user_level_history", "song_cooccurrence"):
        text = plan(getattr(jobs, name)(spark, sf001))
        assert "SinglePartition" not in text, name
