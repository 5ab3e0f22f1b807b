"""Hand-worked star-schema rows, JSON loader cases and warehouse lifecycle."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from listening_warehouse import schemas
from listening_warehouse.operators import star
from listening_warehouse.plans import reports, warehouse
from listening_warehouse.plans.tables import Warehouse
from listening_warehouse.session import new_work_dir

# Made-up events and catalog records, each row exercising one rule (shared titles, case
# differences, same-second events, NULL users and titles, ISO week edges, duplicates).
EVENTS = [
    (1609459199100, 1, "Kit", "free", "Alpha"),
    (1609459199900, 1, "Kit", "paid", "Beta"),
    (1609632000000, 2, "Lou", "free", "Gamma"),
    (1609632001000, 2, "Lou", "free", "alpha"),
    (1609776000000, None, None, "free", None),
    (1609776001000, None, None, "free", None),
    (1546272000000, 2, "Lou", "free", "Delta"),
    (None, 2, "Lou", "free", "Zeta"),
]
CATALOG = [
    ("SO1", "Alpha", "AR1", "Ada", "Oslo", 59.9, 10.7, 2001, 200.5),
    ("SO2", "Beta", "AR1", "Ada", None, None, None, 0, 180.0),
    ("SO3", "Alpha", "AR2", "Bo", "Lima", -12.0, -77.0, 1999, 95.25),
    ("SO4", "Gamma", "AR3", "Bo", None, None, None, 2010, 240.0),
    ("SO5", "Delta", "AR4", "Cy", "Pune", 18.5, 73.9, 2015, 310.0),
    ("SO5", "Delta", "AR4", "Cy", "Pune", 18.5, 73.9, 2015, 310.0),
    ("SO6", None, "AR4", "Cy feat. Di", "Pune", 18.5, 73.9, 2016, 120.0),
]
TIME_ROWS = {
    (dt.datetime(2018, 12, 31, 16, 0, 0), 16, 31, 1, 12, 2018, 1),
    (dt.datetime(2020, 12, 31, 23, 59, 59), 23, 31, 53, 12, 2020, 4),
    (dt.datetime(2021, 1, 3, 0, 0, 0), 0, 3, 53, 1, 2021, 0),
    (dt.datetime(2021, 1, 3, 0, 0, 1), 0, 3, 53, 1, 2021, 0),
    (dt.datetime(2021, 1, 4, 16, 0, 0), 16, 4, 1, 1, 2021, 1),
    (dt.datetime(2021, 1, 4, 16, 0, 1), 16, 4, 1, 1, 2021, 1),
    (None, None, None, None, None, None, None),
}


def events_df(spark, rows=EVENTS):
    names = schemas.STAGING_EVENTS.fieldNames()
    full = []
    for ts, user, first, level, song in rows:
        row = dict.fromkeys(names)
        row.update(ts=ts, userId=user, firstName=first, level=level, song=song, sessionId=1,
                   page="NextSong" if song else "Home", auth="Logged In", itemInSession=0,
                   method="PUT", status=200)
        full.append(tuple(row[n] for n in names))
    return spark.createDataFrame(full, schemas.STAGING_EVENTS)


def catalog_df(spark, rows=CATALOG):
    full = [(1, a, lat, lon, loc, name, sid, title, dur, year)
            for sid, title, a, name, loc, lat, lon, year, dur in rows]
    return spark.createDataFrame(full, schemas.STAGING_SONGS)


def test_star_counts_and_reports(spark):
    events, catalog = events_df(spark), catalog_df(spark)
    facts = star.songplays(events, catalog)
    assert facts.count() == 10
    assert facts.where(F.col("song_id").isNotNull()).count() == 6
    assert star.users(events).count() == 4
    assert star.songs(catalog).count() == 7
    assert star.artists(catalog).count() == 6
    assert star.time(events).count() == 7
    artists = star.artists(catalog)
    assert [tuple(r) for r in reports.top_artists(facts, artists).collect()] == \
        [("Ada", 4), ("Bo", 2), ("Cy", 2), ("Cy feat. Di", 2)]
    time = star.time(events)
    assert [tuple(r) for r in reports.top_hours(facts, time).collect()] == [(16, 4), (23, 3), (0, 2)]
    assert [tuple(r) for r in reports.top_weekdays(facts, time).collect()] == [(1, 4), (4, 3), (0, 2)]
    # The same answers straight from staging.
    assert [tuple(r) for r in reports.top_hours_from_staging(events, catalog).collect()] == [(16, 4), (23, 3), (0, 2)]
    assert [tuple(r) for r in reports.top_artists_from_staging(events, catalog, artists).collect()] == \
        [("Ada", 4), ("Bo", 2), ("Cy", 2), ("Cy feat. Di", 2)]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_time_dimension_ignores_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert {tuple(r) for r in star.time(events_df(spark)).collect()} == TIME_ROWS
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_balanced_join_paths_agree(spark):
    events, catalog = events_df(spark), catalog_df(spark)
    plain = sorted(map(repr, star.songplays(events, catalog).collect()))
    # Without a broadcast, the shuffled join gives the same rows.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = star.songplays(events, catalog)
        assert sorted(map(repr, shuffled.collect())) == plain
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_rebuild_without_reset_doubles_the_star(spark):
    wh = Warehouse(spark, new_work_dir(spark, "test-rerun"))
    wh.reset()
    events, catalog = events_df(spark), catalog_df(spark)
    warehouse.build_star(wh, events, catalog)
    warehouse.build_star(wh, events, catalog)
    counts = {r["table_name"]: r["row_count"] for r in warehouse.star_counts(wh).collect()}
    assert counts == {"songplay_table": 20, "user_table": 8, "song_table": 14, "artist_table": 12, "time_table": 14}
    ids = wh.read("songplay_table").agg(F.min("songplay_id"), F.max("songplay_id"), F.countDistinct("songplay_id"))
    assert tuple(ids.first()) == (0, 19, 20)
    top, _ = warehouse.insight(wh)
    assert [tuple(r) for r in top.collect()] == [("Ada", 16), ("Bo", 8), ("Cy", 8), ("Cy feat. Di", 8)]


def test_reset_twice_and_empty_input(spark):
    wh = Warehouse(spark, new_work_dir(spark, "test-reset"))
    wh.reset()
    wh.reset()
    warehouse.build_star(wh)
    assert {r["row_count"] for r in warehouse.table_counts(wh).collect()} == {0}


# JSON loader cases: (record, path, column type, expected value or "fail"). Made-up records.
LOADER_CASES = [
    ('{"userId":39,"extra":1}', "$['userId']", "int", 39),
    ('{"userId":"39"}', "$['userId']", "int", 39),
    ('{"userId":""}', "$['userId']", "int", None),
    ('{"userId":null}', "$['userId']", "int", None),
    ("{}", "$['userId']", "int", None),
    ('{"userid":39}', "$['userId']", "int", None),
    ('{"registration":1540919166796.0}', "$['registration']", "bigint", 1540919166796),
    ('{"user":{"ids":[4,5]}}', "$['user']['ids'][1]", "int", 5),
    ('{"name":""}', "$['name']", "string", ""),
    ('{"userId":"abc"}', "$['userId']", "int", "fail"),
    ('{"userId":1.7}', "$['userId']", "int", "fail"),
    ('{"userId":1e-13}', "$['userId']", "int", "fail"),
    ('{"userId":"1e-20"}', "$['userId']", "int", "fail"),
    ('{"userId":100e-3}', "$['userId']", "int", "fail"),
    ('{"userId":1.25e1}', "$['userId']", "int", "fail"),
    ('{"userId":"1e-99999999999"}', "$['userId']", "int", "fail"),
    ('{"userId":1.250e2}', "$['userId']", "int", 125),
    ('{"userId":39000E-3}', "$['userId']", "int", 39),
    ('{"userId":-0.00e-40}', "$['userId']", "int", 0),
    ('{"userId":3000000000}', "$['userId']", "int", "fail"),
    ('{"userId":', "$['userId']", "int", "fail"),
    ('{"userId":1}{"userId":2}', "$['userId']", "int", "fail"),
    ("[1]", "$['userId']", "int", "fail"),
]


titles = st.sampled_from(["a", "b", "c", "A", "b ", None])


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(events=st.lists(st.tuples(st.integers(0, 10 ** 12), titles), min_size=0, max_size=12),
       catalog=st.lists(titles, min_size=0, max_size=8))
def test_fact_rows_follow_title_multiplicity(spark, events, catalog):
    ev = events_df(spark, [(ts, 1, "X", "free", t) for ts, t in events])
    cat = catalog_df(spark, [(f"S{i}", t, "AR", "N", None, None, None, 0, 1.0) for i, t in enumerate(catalog)])
    expected = sum(max(1, sum(1 for c in catalog if t is not None and c == t)) for _, t in events)
    assert star.songplays(ev, cat).count() == expected
    assert reports.fact_row_count(ev, cat).first()[0] == expected
    hours = reports.top_hours_from_staging(ev, cat, k=None)
    assert (hours.agg(F.sum("songplay_count")).first()[0] or 0) == expected
