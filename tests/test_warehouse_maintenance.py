"""Incremental loads and dimension merges: reruns change nothing, batch splits do not matter."""

from pyspark.sql import functions as F

from listening_warehouse import jobs, schemas
from listening_warehouse.plans import warehouse
from listening_warehouse.plans.tables import Warehouse
from listening_warehouse.session import new_work_dir
from listening_warehouse.sources import tables

from .oracle import assert_same_rows


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_user_merges_do_not_depend_on_batch_split(spark, data_root):
    events = tables.listen_events(spark, f"{data_root}/odd")
    whole = Warehouse(spark, new_work_dir(spark, "test-merge-whole"))
    warehouse.merge_users(whole, events)
    split = Warehouse(spark, new_work_dir(spark, "test-merge-split"))
    half = F.pmod(F.xxhash64(*events.columns), F.lit(2)) == 0
    warehouse.merge_users(split, events.where(~half))
    warehouse.merge_users(split, events.where(half))
    warehouse.merge_users(split, events.where(~half))
    assert_same_rows(_rows(warehouse.user_dimension(split)), _rows(warehouse.user_dimension(whole)))


def test_song_and_artist_merges_are_idempotent_and_keyed(spark, data_root):
    catalog = tables.song_catalog(spark, f"{data_root}/odd")
    wh = Warehouse(spark, new_work_dir(spark, "test-merge-catalog"))
    warehouse.merge_songs(wh, catalog)
    warehouse.merge_artists(wh, catalog, "catalog")
    once = (_rows(wh.read("song_dimension")), _rows(wh.read("artist_dimension")))
    warehouse.merge_songs(wh, catalog)
    warehouse.merge_artists(wh, catalog, "catalog")
    assert_same_rows(_rows(wh.read("song_dimension")), once[0])
    assert_same_rows(_rows(wh.read("artist_dimension")), once[1])
    songs = wh.read("song_dimension")
    assert songs.count() == songs.select("song_id").distinct().count()


def test_artist_majorities_do_not_depend_on_batch_split(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    catalog = tables.song_catalog(spark, data_dir)
    wh = Warehouse(spark, new_work_dir(spark, "test-merge-artists"))
    half = F.pmod(F.xxhash64(*catalog.columns), F.lit(2)) == 0
    for batch, rows in (("a", catalog.where(half)), ("b", catalog.where(~half)), ("a", catalog.where(half))):
        warehouse.merge_artists(wh, rows, batch)
    assert_same_rows(_rows(wh.read("artist_dimension")), _rows(jobs.merge_artist_dimension(spark, data_dir)))


def test_compaction_keeps_rows_and_later_appends(spark, data_root):
    events = tables.listen_events(spark, f"{data_root}/odd")
    wh = Warehouse(spark, new_work_dir(spark, "test-compact"))
    wh.reset(["staging_events_table"])
    day = F.floor(F.col("ts") / F.lit(86_400_000))
    for i in range(3):
        wh.append("staging_events_table", events.where(F.pmod(day, F.lit(3)) == i))
    before = _rows(wh.read("staging_events_table"))
    assert len(wh.segments("staging_events_table")) == 3
    wh.compact("staging_events_table", files=2)
    assert len(wh.segments("staging_events_table")) == 1
    assert_same_rows(_rows(wh.read("staging_events_table")), before)
    wh.append("staging_events_table", events.where(F.col("ts").isNull()))
    reopened = Warehouse(spark, wh.root)
    assert_same_rows(_rows(reopened.read("staging_events_table")), _rows(events))


def test_new_songs_leave_matched_facts_where_they_are(spark, monkeypatch):
    """Of equal plays without a song, as many go as found one; rows that have a song are not joined or sorted."""
    events = spark.createDataFrame([("known",), ("new",), ("new",), ("none",), (None,)], "song string")
    events = events.select(*[F.col("song") if f.name == "song" else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.STAGING_EVENTS.fields])
    songs = spark.createDataFrame([("known", "S1"), ("new", "S2"), ("new", "S3")], "title string, song_id string")
    songs = songs.select(*[F.col(f.name) if f.name in songs.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.STAGING_SONGS.fields])
    wh = Warehouse(spark, new_work_dir(spark, "test-new-songs"))
    wh.reset()
    wh.append("staging_events_table", events)
    wh.append("staging_songs_table", songs.where("title = 'known'"))
    warehouse.build_star(wh)
    plans, write = [], wh.write_segment
    monkeypatch.setattr(wh, "write_segment", lambda name, df: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or write(name, df))
    warehouse.refresh_songplays(wh, songs.where("title = 'new'"), "new")
    facts = wh.read("songplay_table")
    assert sorted(str(r.song_id) for r in facts.collect()) == ["None", "None", "S1", "S2", "S2", "S3", "S3"]
    assert facts.select("songplay_id").distinct().count() == 7
    assert not [line for line in plans[0].splitlines() if "Join" in line and "songplay_id" in line]


def test_monthly_loads_equal_full_builds(spark, data_root):
    lines, paths, files = (tables.read(spark, f"{data_root}/odd", name) for name in ("event_log_lines", "event_json_paths", "song_files"))
    wh = Warehouse(spark, new_work_dir(spark, "test-monthly"))
    wh.reset()
    held = {}
    for r in warehouse.load_by_month(wh, lines, paths, files).collect():
        held.setdefault(r.load_month, {})[r.table_name] = r.row_count
    for month, counts in held.items():
        def so_far(df):
            return df.where(F.date_format("file_mtime", "yyyy-MM") <= str(month)[:7])
        full = Warehouse(spark, new_work_dir(spark, "test-full"))
        full.reset()
        warehouse.land_event_log(full, so_far(lines), paths)
        warehouse.land_song_files(full, so_far(files))
        events = warehouse.landed_events(full).drop("file_path", "line_no")
        songs = warehouse.landed_songs(full).drop("file_path")
        warehouse.build_star(full, events, songs)
        want = {r.table_name: r.row_count for r in warehouse.star_counts(full).collect()}
        want |= {"staging_events_table": events.count(), "staging_songs_table": songs.count(),
                 "rejected": warehouse.event_quarantine(full).count() + warehouse.song_quarantine(full).count()}
        assert counts == want
    for name in schemas.STAR_TABLES:
        mine, whole = (w.read(name).drop("songplay_id") for w in (wh, full))
        assert mine.exceptAll(whole).isEmpty() and whole.exceptAll(mine).isEmpty()
    facts = wh.read("songplay_table")
    assert facts.select("songplay_id").distinct().count() == facts.count()
    warehouse.load_by_month(wh, lines, paths, files)
    assert {r.table_name: r.row_count for r in warehouse.table_counts(wh).collect()}.items() <= held[max(held)].items()


def test_segments_are_packed_tightly(spark):
    wh = Warehouse(spark, new_work_dir(spark, "test-packed"))
    segment = wh.write_segment("song_table", spark.sql("SELECT 'S1' song_id, 'One' title, 'A1' artist_id, 2001 year, 1.5D duration"))
    assert any(path.endswith(".zstd.parquet") for path in spark.read.parquet(f"{wh.path('song_table')}/{segment}").inputFiles())
