"""The warehouse pipeline: staging loads, star builds and keyed-dimension maintenance.

Tables live in a ``Warehouse`` (append-only segments plus a commit log, see ``tables``). Steps,
in the order the full run uses them:

* ``reset``             - (re)create the seven tables empty;
* ``stage_event_log``   - strict load of raw event lines into ``staging_events_table``;
* ``stage_song_files``  - strict load of raw song files into ``staging_songs_table``;
* ``build_star``        - append the five star tables, each computed from staging only;
* ``table_counts`` / ``insight`` - row counts and the two top-5 reports on stored tables.

Steps for running the warehouse day after day:

* ``land_event_log`` / ``land_song_files`` - loads that set bad input aside with a reason;
* ``load_new_event_files`` - exactly-once incremental load of newly landed log files;
* ``build_star_resumable`` - a star build that a restart completes without doubling rows;
* ``append_songplays``  - fact rows for a new batch of staged events, ids continuing;
* ``refresh_songplays`` - match stored facts with catalog records that arrived later;
* ``extend_time``       - add only unseen event seconds to the time table;
* ``load_landed``       - all of the above for what landed since the last run; ``load_by_month``
  runs it month by month;
* ``merge_users`` / ``merge_songs`` / ``merge_artists`` - upserts of one-row-per-key dimensions.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from typing import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import schemas
from ..operators import dimensions, star
from ..sources import event_log, json_folders, song_files
from . import reports
from .tables import Pending, Warehouse

__all__ = ["Warehouse"]

EVENT_LANDING = "event_landing"
SONG_LANDING = "song_landing"
LOADED_FILES = "loaded_event_files"


# Staging loads.

def stage_event_log(wh: Warehouse, lines: DataFrame, paths: DataFrame) -> None:
    """Append every non-blank line to staging; any bad line fails the load, committing nothing."""
    wh.append("staging_events_table", event_log.strict_rows(lines, event_log.path_targets(paths)))


def stage_song_files(wh: Warehouse, files: DataFrame) -> None:
    """Append one catalog row per file; any bad file fails the load, committing nothing."""
    wh.append("staging_songs_table", song_files.strict_rows(song_files.parse_files(files)))


def stage_all(wh: Warehouse, lines: DataFrame, paths: DataFrame, files: DataFrame) -> None:
    """Both strict loads in one commit: a bad line or file leaves both staging tables as they were."""
    events = event_log.strict_rows(lines, event_log.path_targets(paths))
    songs = song_files.strict_rows(song_files.parse_files(files))
    wh.commit([Pending(name, "append", wh.write_segment(name, rows))
               for name, rows in (("staging_events_table", events), ("staging_songs_table", songs))])


def load_json_folders(wh: Warehouse, events: str, songs: str, mapping: str) -> None:
    """Stage every JSON record below the folders ``events`` and ``songs`` and build the star from them.
    ``mapping`` is the file that lists the event columns' JSON paths."""
    stage_all(wh, json_folders.event_lines(wh.spark, events), json_folders.path_mapping(wh.spark, mapping),
              json_folders.song_records(wh.spark, songs))
    build_star(wh)


def land_event_log(wh: Warehouse, lines: DataFrame, paths: DataFrame) -> None:
    """Single-pass load keeping bad lines: one write split by outcome into staged rows (with
    file_path and line_no) and quarantined lines (with the raw line and a reason)."""
    parsed = event_log.parse_lines(lines, event_log.path_targets(paths))
    wh.append(EVENT_LANDING, event_log.landing_rows(parsed), partition_by=["outcome"])


def _landing_part(wh: Warehouse, name: str, outcome: str) -> DataFrame:
    return wh.read(name).where(F.col("outcome") == outcome).drop("outcome")


def landed_events(wh: Warehouse) -> DataFrame:
    """Staged rows of the event landing table: file_path, line_no and the 18 event columns."""
    return _landing_part(wh, EVENT_LANDING, "staged").select(*event_log.LINEAGE, *event_log.EVENT_COLUMNS)


def event_quarantine(wh: Warehouse) -> DataFrame:
    """Quarantined lines: file_path, line_no, line, reason."""
    bad = _landing_part(wh, EVENT_LANDING, "quarantined")
    return event_log.refine_reason(bad.select("file_path", "line_no", "line", "reason"))


def _song_landing_rows(files: DataFrame) -> DataFrame:
    parsed = song_files.parse_files(files)
    fault = F.col("_fault")
    return parsed.select(
        "file_path", *song_files.SONG_COLUMNS,
        F.when(fault.isNotNull(), F.col("body")).alias("body"),
        F.when(fault == "bad_value", F.concat(F.lit("bad_value:"), F.col("_bad_column")))
        .otherwise(fault).alias("reason"),
        F.when(fault.isNull(), F.lit("staged")).otherwise(F.lit("quarantined")).alias("outcome"))


def land_song_files(wh: Warehouse, files: DataFrame) -> None:
    """Single-pass song load keeping bad files aside, split by outcome like events."""
    wh.append(SONG_LANDING, _song_landing_rows(files), partition_by=["outcome"])


def landed_songs(wh: Warehouse) -> DataFrame:
    return _landing_part(wh, SONG_LANDING, "staged").select("file_path", *song_files.SONG_COLUMNS)


def song_quarantine(wh: Warehouse) -> DataFrame:
    """Quarantined files: file_path, body, reason."""
    bad = _landing_part(wh, SONG_LANDING, "quarantined")
    return song_files.refine_reason(bad.select("file_path", "body", "reason"))


def load_new_event_files(wh: Warehouse, lines: DataFrame, paths: DataFrame) -> None:
    """Load every log file not loaded before, whatever its landing time, exactly once.

    The landed rows (staged, quarantined and blank, split by outcome) and the per-file record
    in ``loaded_event_files`` are committed together, so a run stopped before its commit leaves
    no trace and a rerun loads the same files again; files already recorded are skipped. New files
    are found from the paths alone, only their range of paths is read, and without any nothing is
    written.
    """
    loaded = wh.read(LOADED_FILES).select("file_path")
    first, last = lines.select("file_path").distinct().join(loaded, "file_path", "left_anti") \
        .agg(F.min("file_path"), F.max("file_path")).first()
    if first is None:
        return
    fresh = lines.where(F.col("file_path").between(first, last)).join(loaded, "file_path", "left_anti")
    parsed = event_log.parse_lines(fresh, event_log.path_targets(paths))
    landing = wh.write_segment(EVENT_LANDING, event_log.landing_rows(parsed, keep_blank=True),
                               partition_by=["outcome"])
    written = wh.spark.read.schema(schemas.EVENT_LANDING).parquet(f"{wh.path(EVENT_LANDING)}/{landing}")
    per_file = written.groupBy("file_path").agg(
        F.sum(F.when(F.col("outcome") == "staged", 1).otherwise(0)).cast("long").alias("loaded_rows"),
        F.sum(F.when(F.col("outcome") == "quarantined", 1).otherwise(0)).cast("long").alias("rejected_lines"))
    record = wh.write_segment(LOADED_FILES, per_file)
    wh.commit([Pending(EVENT_LANDING, "append", landing), Pending(LOADED_FILES, "append", record)])


def loaded_event_files(wh: Warehouse) -> DataFrame:
    return wh.read(LOADED_FILES)


# Star build.

def next_songplay_id(wh: Warehouse) -> int:
    """One past the largest committed songplay id (0 for an empty table)."""
    top = wh.read("songplay_table").agg(F.max("songplay_id")).first()[0]
    return 0 if top is None else int(top) + 1


def _star_steps(wh: Warehouse, events: DataFrame, catalog: DataFrame, **join_options) \
        -> list[tuple[str, Callable[[], DataFrame]]]:
    return [
        ("songplay_table", lambda: star.with_songplay_ids(
            star.songplays(events, catalog, **join_options), next_songplay_id(wh))),
        ("user_table", lambda: star.users(events)),
        ("song_table", lambda: star.songs(catalog)),
        ("artist_table", lambda: star.artists(catalog)),
        ("time_table", lambda: star.time(events)),
    ]


def run_concurrently(tasks: list[Callable[[], None]], parallel: int) -> None:
    """Run independent steps, up to ``parallel`` Spark jobs at a time; re-raise the first
    failure after the others have finished."""
    if parallel <= 1:
        for task in tasks:
            task()
        return
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        futures = [pool.submit(task) for task in tasks]
        errors = [f.exception() for f in futures]
    failed = [e for e in errors if e is not None]
    if failed:
        raise failed[0]


def build_star(wh: Warehouse, events: DataFrame | None = None, catalog: DataFrame | None = None,
               parallel: int = 5, **join_options) -> None:
    """Append the five star tables, each computed from the staging tables only.

    Inserts append and never check for rows already present, so a second build doubles every
    star table; fact ids continue after the largest stored id. The five tables are independent,
    so their jobs are submitted together (``parallel`` at a time) and share the cluster.
    """
    events = events if events is not None else wh.read("staging_events_table")
    catalog = catalog if catalog is not None else wh.read("staging_songs_table")
    steps = _star_steps(wh, events, catalog, **join_options)
    run_concurrently([lambda name=name, rows=rows: wh.append(name, rows()) for name, rows in steps], parallel)


def build_star_resumable(wh: Warehouse, run_id: str, events: DataFrame | None = None,
                         catalog: DataFrame | None = None,
                         on_written: Callable[[str], None] | None = None, parallel: int = 5,
                         **join_options) -> list[str]:
    """The star build of ``build_star`` that can be stopped anywhere and started again.

    Each table's rows go to a new segment and are committed together with the step name under
    ``run_id``. A restart with the same ``run_id`` skips committed steps; a step that was
    stopped mid-write is written again into a fresh segment, its partial files never being
    part of the table. ``on_written(table)`` runs after a segment is written and before its
    commit. Independent tables are written concurrently (``parallel`` at a time); a stop in one
    lets the others finish. Returns the steps this call committed.
    """
    events = events if events is not None else wh.read("staging_events_table")
    catalog = catalog if catalog is not None else wh.read("staging_songs_table")
    done = wh.steps_done(run_id)
    committed = []

    def step(name: str, rows: Callable[[], DataFrame]) -> None:
        segment = wh.write_segment(name, rows())
        if on_written is not None:
            on_written(name)
        wh.commit([Pending(name, "append", segment, step=name)], run_id)
        committed.append(name)

    run_concurrently([lambda name=name, rows=rows: step(name, rows)
                      for name, rows in _star_steps(wh, events, catalog, **join_options) if name not in done],
                     parallel)
    return committed


def _digest(rows: DataFrame) -> str:
    """Tells sets of rows apart, in whatever order or files they come."""
    sums = [F.sum(F.xxhash64(F.lit(seed), *rows.columns).cast("decimal(38,0)")) for seed in (1, 2)]
    return "-".join(str(value) for value in rows.agg(F.count(F.lit(1)), *sums).first())


def append_songplays(wh: Warehouse, new_events: DataFrame, catalog: DataFrame, **join_options) -> bool:
    """Append fact rows for ``new_events`` only, ids continuing after the stored maximum.

    The fact segment is committed together with a digest of the events, so the same events add nothing when
    they come again, under whatever name. Returns whether rows were appended.
    """
    run_id, batch = "songplay-increments", _digest(new_events)
    if batch in wh.steps_done(run_id):
        return False
    facts = star.with_songplay_ids(star.songplays(new_events, catalog, **join_options), next_songplay_id(wh))
    wh.commit([Pending("songplay_table", "append", wh.write_segment("songplay_table", facts), step=batch)], run_id)
    return True


def extend_time(wh: Warehouse, events: DataFrame) -> None:
    """Append time rows for event seconds the time table does not hold yet (NULL included at
    most once); running again with the same events adds nothing."""
    held = wh.read("time_table").select(F.col("start_time").alias("_held"))
    seconds = star.event_seconds(events)
    missing = seconds.join(held, seconds["start_time"].eqNullSafe(held["_held"]), "left_anti")
    wh.append("time_table", star.time_rows(missing))


def star_counts(wh: Warehouse) -> DataFrame:
    return wh.row_counts(schemas.STAR_TABLES)


def table_counts(wh: Warehouse) -> DataFrame:
    return wh.row_counts(schemas.WAREHOUSE_TABLES)


# Keyed dimensions.

def merge_users(wh: Warehouse, events: DataFrame) -> None:
    """Upsert each listener's latest profile and level into ``user_dimension``."""
    merged = dimensions.merge_latest_users(wh.read("user_dimension"), dimensions.latest_users(events))
    wh.overwrite("user_dimension", merged)


def merge_songs(wh: Warehouse, catalog: DataFrame) -> None:
    """Upsert one chosen record per song id into ``song_dimension``."""
    merged = dimensions.replace_by_key(wh.read("song_dimension"), dimensions.chosen_songs(catalog), "song_id")
    wh.overwrite("song_dimension", merged)


def merge_artists(wh: Warehouse, catalog: DataFrame, batch_id: str) -> bool:
    """Upsert one majority row per artist id into ``artist_dimension``.

    Majorities are taken over the records of all batches, whose counts are kept in ``artist_values``. A
    batch already merged is skipped. Returns whether it was merged."""
    run_id = "artist-batches"
    if batch_id in wh.steps_done(run_id):
        return False
    counts = wh.write_segment("artist_values", dimensions.add_artist_values(wh.read("artist_values"), dimensions.artist_values(catalog)))
    written = wh.spark.read.schema(schemas.ARTIST_VALUES).parquet(f"{wh.path('artist_values')}/{counts}")
    artists = wh.write_segment("artist_dimension", dimensions.majority_artists(written))
    wh.commit([Pending("artist_values", "replace", counts), Pending("artist_dimension", "replace", artists, batch_id)], run_id)
    return True


def user_dimension(wh: Warehouse) -> DataFrame:
    return wh.read("user_dimension").select(*schemas.USERS_LATEST_COLUMNS)


# Reports on stored tables.

def insight(wh: Warehouse) -> tuple[DataFrame, DataFrame]:
    """The two top-5 reports (artists, hours) on the stored star tables."""
    songplays = wh.read("songplay_table")
    return (reports.top_artists(songplays, wh.read("artist_table")),
            reports.top_hours(songplays, wh.read("time_table")))


def summary(spark: SparkSession) -> DataFrame:
    """(report, item, row_count): row counts, top artists and top hours of the registered tables."""
    counts = reports.row_counts({name: spark.table(name) for name in schemas.WAREHOUSE_TABLES})
    songplays = spark.table("songplay_table")
    parts = {"row_counts": counts, "top_artists": reports.top_artists(songplays, spark.table("artist_table")),
             "top_hours": reports.top_hours(songplays, spark.table("time_table"))}
    return reduce(DataFrame.unionByName, [
        df.select(F.lit(name).alias("report"), F.col(df.columns[0]).cast("string").alias("item"), F.col(df.columns[1]).alias("row_count"))
        for name, df in parts.items()])


def refresh_songplays(wh: Warehouse, records: DataFrame, part_id: str) -> bool:
    """Match stored fact rows with newly arrived catalog ``records`` and add those to the staged catalog.

    Every staged event gains a fact row for each new record of its title. If it had no match before,
    its fact row without a song goes. All other fact rows keep their ids. Both tables are committed
    together with ``part_id``, so applying a part again changes nothing. Returns whether it was applied.
    """
    run_id = "catalog-parts"
    if part_id in wh.steps_done(run_id):
        return False
    facts, events = wh.read("songplay_table"), wh.read("staging_events_table")
    known, new = (songs.select(F.col("title").alias("_song")) for songs in (wh.read("staging_songs_table"), records))
    first_matched = star.event_parts(events).join(new, "_song", "left_semi").join(known, "_song", "left_anti").select(*star.EVENT_PART)
    # Fact rows without a song do not name their title: of rows that are equal but for their id, as many
    # go as events of that description found their first match. Those events, without an id, come first in
    # the order. Rows with a song stay where they are.
    without_song = F.col("song_id").isNull() & F.col("artist_id").isNull()
    in_order = Window.partitionBy(*star.EVENT_PART).orderBy(F.col("songplay_id").asc_nulls_first()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    unmatched = facts.where(without_song).unionByName(first_matched, allowMissingColumns=True) \
        .withColumn("_gone", F.count_if(F.col("songplay_id").isNull()).over(in_order)) \
        .withColumn("_n", F.count("songplay_id").over(in_order)) \
        .where(F.col("songplay_id").isNotNull() & (F.col("_n") > F.col("_gone"))).drop("_gone", "_n")
    kept = facts.where(~without_song).unionByName(unmatched)
    added = star.with_songplay_ids(star.matched_songplays(events, records), next_songplay_id(wh))
    wh.commit([Pending("songplay_table", "replace", wh.write_segment("songplay_table", kept.unionByName(added)), part_id),
               Pending("staging_songs_table", "append", wh.write_segment("staging_songs_table", records))], run_id)
    return True


def load_landed(wh: Warehouse, lines: DataFrame, paths: DataFrame, files: DataFrame, run_id: str) -> None:
    """Load newly landed event lines and song files and bring the star up to date with them.

    Bad lines and files are set aside with a reason. New songs also match events of earlier runs, new events
    meet all songs, and dimensions gain only rows they lack, so every table equals a full build from all that
    has landed. The run commits twice, songs first; repeating it, finished or stopped, changes nothing twice.
    """
    done = wh.steps_done(run_id)

    def landed(name: str, rows: DataFrame) -> tuple[Pending, DataFrame]:
        segment = wh.write_segment(name, rows, partition_by=["outcome"])
        stored = wh.spark.read.schema(schemas.ALL_TABLES[name]).parquet(f"{wh.path(name)}/{segment}")
        return Pending(name, "append", segment, "landed"), stored.where(F.col("outcome") == "staged")

    def append(name: str, rows: DataFrame) -> Pending:
        return Pending(name, "append", wh.write_segment(name, rows), "landed")
    if "landed" in done:
        return
    song_landing, songs = landed(SONG_LANDING, _song_landing_rows(files))
    songs = songs.select(*song_files.SONG_COLUMNS)
    refresh_songplays(wh, songs, run_id)
    event_landing, events = landed(EVENT_LANDING, event_log.landing_rows(event_log.parse_lines(lines, event_log.path_targets(paths))))
    events = events.select(*event_log.EVENT_COLUMNS)
    facts = star.with_songplay_ids(star.songplays(events, wh.read("staging_songs_table")), next_songplay_id(wh))
    # EXCEPT compares whole rows and takes NULLs as equal.
    wh.commit([song_landing, event_landing, append("staging_events_table", events), append("songplay_table", facts), append("song_table", star.songs(songs)),
               append("user_table", star.users(events).subtract(wh.read("user_table"))),
               append("artist_table", star.artists(songs).subtract(wh.read("artist_table"))),
               append("time_table", star.time(events).subtract(wh.read("time_table")))], run_id)


def load_by_month(wh: Warehouse, lines: DataFrame, paths: DataFrame, files: DataFrame) -> DataFrame:
    """``load_landed`` once for each UTC month in which files landed, oldest first. Returns load_month, table_name
    and row_count: what each table held after each run, and under ``rejected`` the bad lines and files so far."""
    month = F.trunc(F.to_date(F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00' + unix_seconds(file_mtime) * INTERVAL '1' SECOND")), "month")
    lines, files = lines.withColumn("_month", month), files.withColumn("_month", month)
    months = [r[0] for r in lines.select("_month").union(files.select("_month")).distinct().orderBy("_month").collect()]
    held = []
    for landed in months:
        now = F.col("_month") == F.lit(landed)
        load_landed(wh, lines.where(now).drop("_month"), paths, files.where(now).drop("_month"), f"landed-{landed}")
        rejected = event_quarantine(wh).select("reason").union(song_quarantine(wh).select("reason"))
        counts = table_counts(wh).unionByName(rejected.agg(F.lit("rejected").alias("table_name"), F.count(F.lit(1)).alias("row_count")))
        # Eight numbers a run: counted now, they don't keep every run's plan in the driver's memory.
        held += [(landed, r["table_name"], r["row_count"]) for r in counts.collect()]
    return wh.spark.createDataFrame(held, "load_month date, table_name string, row_count long")


@dataclass
class EtlResult:
    counts: DataFrame
    top_artists: DataFrame
    top_hours: DataFrame


def run_etl(wh: Warehouse, lines: DataFrame, paths: DataFrame, files: DataFrame, show: bool = False) -> EtlResult:
    """Reset, stage raw events and songs, build the star, then count and report.

    A failed staging load raises; tables written by earlier steps stay as they are and no
    later step runs.
    """
    wh.reset()
    stage_event_log(wh, lines, paths)
    stage_song_files(wh, files)
    build_star(wh)
    result = EtlResult(table_counts(wh), *insight(wh))
    if show:
        result.counts.show(truncate=False)
        result.top_artists.show(truncate=False)
        result.top_hours.show(truncate=False)
    return result
