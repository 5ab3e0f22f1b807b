"""Streams stopped and restarted between landings end with the batch answer."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from listening_warehouse import jobs, schemas
from listening_warehouse.reference_sql import statements
from listening_warehouse.sources import tables
from listening_warehouse.streaming import queries as streams
from listening_warehouse.streaming import sinks
from listening_warehouse.streaming import sources as stream_sources

from .oracle import assert_same_rows, duckdb_rows

STREAMS = {
    "stream_plays_per_minute": (streams.plays_per_minute, streams.read_plays_per_minute),
    "stream_artist_play_counts": (streams.artist_play_counts, streams.read_artist_play_counts),
    "stream_active_users_sliding": (streams.active_users_sliding, streams.read_active_users_sliding),
    "stream_session_windows": (streams.session_windows, streams.read_session_windows),
    "stream_dedupe_events": (streams.dedupe_events, streams.read_deduped_events),
    "stream_upgrade_conversions": (streams.upgrade_conversions, streams.read_upgrade_conversions),
    "stream_error_alerts": (streams.error_alerts, streams.read_error_alerts),
}

CHANGELOG_KEYS = {
    "stream_plays_per_minute": (streams.PLAYS_PER_MINUTE, ["window_start"]),
    "stream_artist_play_counts": (streams.ARTIST_PLAYS, ["artist"]),
    "stream_active_users_sliding": (streams.ACTIVE_USERS, ["window_start"]),
    "stream_session_windows": (streams.ACTIVITY, ["user_id", "slot"]),
    "stream_error_alerts": (streams.BURSTS, ["user_id", "first_ms"]),
}


def _parts_latest_first(events, parts=3):
    """The events cut into ``parts`` by day, latest days first, so that every later landing
    holds rows older than those already consumed."""
    day = F.floor(F.coalesce(F.col("ts"), F.lit(0)) / F.lit(86_400_000))
    bucket = F.pmod(day, F.lit(parts))
    return [events.where(bucket == i) for i in reversed(range(parts))]


@pytest.mark.parametrize("name", sorted(STREAMS))
def test_stream_survives_restarts(spark, data_root, name):
    data_dir = f"{data_root}/odd"
    start, read = STREAMS[name]
    work = tempfile.mkdtemp(prefix="stream-test-")
    landing, out, checkpoint = f"{work}/landing", f"{work}/out", f"{work}/checkpoint"
    os.makedirs(landing)
    for i, part in enumerate(_parts_latest_first(tables.listen_events(spark, data_dir))):
        # A new file lands, then a fresh query resumes from the checkpoint.
        part.coalesce(1).write.parquet(f"{landing}/part-{i}")
        query = start(stream_sources.listen_event_stream(spark, landing), out, checkpoint)
        query.awaitTermination()
        assert query.exception() is None
        if i == 1 and name in CHANGELOG_KEYS:
            # Compacting the changelog between runs changes nothing a reader sees.
            before = sorted(map(repr, read(spark, out).collect()))
            sinks.compact_changelog(spark, out, *CHANGELOG_KEYS[name])
            assert sorted(map(repr, read(spark, out).collect())) == before
    got = read(spark, out)
    cols, expected = duckdb_rows(data_dir, statements()[name])
    assert got.columns == cols
    assert_same_rows([tuple(r) for r in got.select(*cols).collect()], expected)


def test_small_files_share_a_batch(spark, data_root):
    work = tempfile.mkdtemp(prefix="stream-files-test-")
    tables.listen_events(spark, f"{data_root}/sf0.001").repartition(6).write.parquet(f"{work}/listen_events.parquet")
    query = streams.artist_play_counts(jobs._event_stream(spark, work), f"{work}/out", f"{work}/checkpoint")
    query.awaitTermination()
    assert [p["batchId"] for p in query.recentProgress if p["numInputRows"]] == [0]


def test_seen_rows_stay_off_the_heap(spark, tmp_path):
    """Rows that differ only in where a value stands, or in a value against none, are not copies."""
    names = [f.name for f in schemas.STAGING_EVENTS.fields]
    blank = dict.fromkeys(names)
    rows = [blank | row for row in ({"artist": "a"}, {"auth": "a"}, {"artist": ""}, {"artist": "-"}, {"artist": "a", "auth": ""}, {"length": 0.0})]
    copies = [*rows, *rows, blank | {"length": -0.0}]
    spark.createDataFrame([tuple(r[n] for n in names) for r in copies], schemas.STAGING_EVENTS).write.parquet(f"{tmp_path}/landing")
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass", None)
    query = streams.dedupe_events(stream_sources.listen_event_stream(spark, f"{tmp_path}/landing"), f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    query.awaitTermination()
    assert streams.read_deduped_events(spark, f"{tmp_path}/out").count() == len(rows)
    state = query.lastProgress["stateOperators"][0]["customMetrics"]
    assert any(name.startswith("rocksdb") for name in state)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) == before


def test_late_event_joins_two_sessions(spark):
    work = tempfile.mkdtemp(prefix="stream-sessions-test-")
    os.makedirs(f"{work}/landing")

    def land(name, rows):
        events = spark.createDataFrame(rows, "userId int, second long")
        columns = [F.col("userId") if f.name == "userId" else (F.col("second") * 1000).alias("ts") if f.name == "ts"
                   else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.STAGING_EVENTS.fields]
        events.select(*columns).coalesce(1).write.parquet(f"{work}/landing/{name}")
        streams.session_windows(stream_sources.listen_event_stream(spark, f"{work}/landing"),
                                f"{work}/out", f"{work}/checkpoint").awaitTermination()
        start = F.unix_seconds(F.col("session_start").cast("timestamp"))
        end = F.unix_seconds(F.col("session_end").cast("timestamp"))
        return sorted(tuple(r) for r in streams.read_session_windows(spark, f"{work}/out").select("user_id", start, end, "events").collect())

    # Listener 1 pauses for 50 minutes, listener 2 for exactly 30, listener 3 for a second less, before 1970 too.
    got = land("first", [(1, 0), (1, 600), (1, 3600), (2, 0), (2, 1800), (3, -1799), (3, 0), (3, 1799)])
    rest = [(2, 0, 1800, 1), (2, 1800, 3600, 1), (3, -1799, 3599, 3)]
    assert got == [(1, 0, 2400, 2), (1, 3600, 5400, 1), *rest]
    # An event 25 minutes after the first session's end joins both.
    assert land("late", [(1, 2100)]) == [(1, 0, 5400, 4), *rest]
