"""Estimates stay within their error bounds; samples obey their laws."""

import pytest
from pyspark.sql import functions as F

from listening_warehouse import jobs
from listening_warehouse.operators import sketches
from listening_warehouse.sources import tables

from .oracle import duckdb_rows


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_distinct_estimates_within_five_percent(spark, data_root, dataset):
    data_dir = f"{data_root}/{dataset}"
    est = {r[0]: r[1] for r in jobs.approx_listeners_per_artist(spark, data_dir).collect()}
    _, exact = duckdb_rows(data_dir, "SELECT artist, count(DISTINCT userId) FROM listen_events "
                                     "WHERE page = 'NextSong' AND artist IS NOT NULL AND userId IS NOT NULL GROUP BY 1")
    assert set(est) == {a for a, _ in exact}
    assert all(abs(est[a] - n) <= 0.05 * n for a, n in exact)
    est = {r[0]: r[1] for r in jobs.approx_daily_distinct_users(spark, data_dir).collect()}
    _, exact = duckdb_rows(data_dir, "SELECT CAST(make_timestamp((ts // 1000) * 1000000) AS DATE), count(DISTINCT userId) "
                                     "FROM listen_events WHERE userId IS NOT NULL AND ts IS NOT NULL GROUP BY 1")
    assert set(est) == {d for d, _ in exact}
    assert all(abs(est[d] - n) <= 0.05 * n for d, n in exact)


def test_session_length_quantiles_within_rank_tolerance(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    got = {r["quantile"]: r["duration_ms"] for r in jobs.approx_session_length_quantiles(spark, data_dir).collect()}
    values = sorted(r["duration_ms"] for r in jobs.session_summary(spark, data_dir).collect()
                    if r["duration_ms"] is not None)
    n = len(values)
    assert sorted(got) == [0.5, 0.9, 0.99]
    for q, v in got.items():
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert any(n * (q - 0.01) <= r <= n * (q + 0.01) for r in ranks)


def test_heavy_hitters_find_every_frequent_title(spark, data_root):
    data_dir = f"{data_root}/odd"
    events = tables.listen_events(spark, data_dir)
    # A tiny counter budget forces the summary to evict, exercising its error bound.
    got = {r["song"]: r["plays_est"] for r in
           sketches.approx_heavy_hitter_titles(events, min_share=0.01, capacity=300).collect()}
    _, exact = duckdb_rows(data_dir, "SELECT song, count(*) FROM listen_events "
                                     "WHERE page = 'NextSong' AND song IS NOT NULL GROUP BY 1")
    total = sum(n for _, n in exact)
    counts = dict(exact)
    assert {s for s, n in exact if n >= 0.01 * total} <= set(got)
    assert all(counts[s] - total / 301 <= e <= counts[s] for s, e in got.items())


def test_sample_is_reproducible_across_partitionings(spark, data_root):
    data_dir = f"{data_root}/odd"
    first = sorted(map(tuple, jobs.sample_events_by_level(spark, data_dir).collect()), key=repr)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        again = sorted(map(tuple, jobs.sample_events_by_level(spark, data_dir).collect()), key=repr)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert first == again


def test_sample_by_content_is_partition_free_and_within_bounds(spark, data_root):
    events = tables.listen_events(spark, f"{data_root}/odd")
    a = sketches.sample_events_by_level(events, seed=3)
    b = sketches.sample_events_by_level(events.repartition(7), seed=3)
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)
    for level, p in sketches.LEVEL_FRACTIONS.items():
        n = events.where(F.col("level") == level).count()
        kept = a.where(F.col("level") == level).count()
        assert abs(kept - p * n) <= 4 * (n * p * (1 - p)) ** 0.5
    assert a.where(~F.col("level").isin(list(sketches.LEVEL_FRACTIONS))).count() == 0
