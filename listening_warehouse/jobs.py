"""One entry point per published query: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` holds one Parquet dataset per input table (``listen_events.parquet``,
``song_catalog.parquet``, ``event_log_lines.parquet``, ``song_files.parquet``,
``event_json_paths.parquet``). Jobs that only read return a lazy DataFrame; jobs that write
tables do their writes under a fresh folder of the session's checkpoint root and return a
DataFrame over what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import schemas
from .operators import activity, cancellations, graphs, models, profiles, sketches, star, timelines
from .plans import reports, warehouse
from .plans.warehouse import Warehouse
from .session import new_work_dir, written
from .sources import event_log, tables
from .streaming import queries as streams
from .streaming import sources as stream_sources


def _events(spark, data_dir):
    return tables.listen_events(spark, data_dir)


def _catalog(spark, data_dir):
    return tables.song_catalog(spark, data_dir)


# Star-schema tables, lazily, straight from staging.

def songplays_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song-play fact rows (no id): every event joined to same-title catalog records."""
    return star.songplays(_events(spark, data_dir), _catalog(spark, data_dir))


def assign_songplay_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows with dense, reproducible ids 0..n-1."""
    return star.with_songplay_ids(songplays_fact(spark, data_dir))


def users_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.users(_events(spark, data_dir))


def songs_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.songs(_catalog(spark, data_dir))


def artists_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.artists(_catalog(spark, data_dir))


def time_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.time(_events(spark, data_dir))


# Reports.

def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the two staging tables and the five star tables built from them."""
    events, catalog = _events(spark, data_dir), _catalog(spark, data_dir)
    parts = {
        "staging_events_table": events,
        "staging_songs_table": catalog,
        "user_table": star.users(events),
        "song_table": star.songs(catalog),
        "artist_table": star.artists(catalog),
        "time_table": star.event_seconds(events),
    }
    counted = reports.row_counts(parts)
    facts = reports.fact_row_count(events, catalog).selectExpr("'songplay_table' AS table_name", "row_count")
    return counted.unionByName(facts)


def top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    events, catalog = _events(spark, data_dir), _catalog(spark, data_dir)
    return reports.top_artists_from_staging(events, catalog, star.artists(catalog))


def top_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_hours_from_staging(_events(spark, data_dir), _catalog(spark, data_dir))


def top_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_weekdays_from_staging(_events(spark, data_dir), _catalog(spark, data_dir))


def top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_songs_from_staging(_events(spark, data_dir), _catalog(spark, data_dir))


def plays_by_release_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.plays_by_release_decade(_events(spark, data_dir), _catalog(spark, data_dir))


def hourly_traffic_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hourly_traffic_by_level(_events(spark, data_dir), _catalog(spark, data_dir))


def top_artists_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = _catalog(spark, data_dir)
    return reports.top_artists_by_week(_events(spark, data_dir), catalog, star.artists(catalog))


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.traffic_rollup(_events(spark, data_dir), _catalog(spark, data_dir))


def star_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows of each stored star build that lack their time or artist row."""
    return reports.star_integrity(*[tables.read(spark, data_dir, name) for name in ("star_songplays", "star_artists", "star_times")])


# Raw loads and the warehouse pipeline. Each run writes under a fresh folder.

def _warehouse(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(spark, new_work_dir(spark, label))


def _lines(spark, data_dir):
    return tables.read(spark, data_dir, "event_log_lines")


def _paths(spark, data_dir):
    return tables.read(spark, data_dir, "event_json_paths")


def _files(spark, data_dir):
    return tables.read(spark, data_dir, "song_files")


def stage_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict load of the raw event log into staging; fails on any bad line."""
    wh = _warehouse(spark, "stage-event-log")
    wh.reset(["staging_events_table"])
    warehouse.stage_event_log(wh, _lines(spark, data_dir), _paths(spark, data_dir))
    return wh.read("staging_events_table")


def stage_event_log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load of the raw event log keeping good lines with their origin, bad lines aside."""
    wh = _warehouse(spark, "stage-event-log-quarantine")
    warehouse.land_event_log(wh, _lines(spark, data_dir), _paths(spark, data_dir))
    return warehouse.landed_events(wh)


def stage_song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict load of the raw song files into staging; fails on any bad file."""
    wh = _warehouse(spark, "stage-song-files")
    wh.reset(["staging_songs_table"])
    warehouse.stage_song_files(wh, _files(spark, data_dir))
    return wh.read("staging_songs_table")


def stage_song_files_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load of the raw song files keeping good files with their path, bad files aside."""
    wh = _warehouse(spark, "stage-song-files-quarantine")
    warehouse.land_song_files(wh, _files(spark, data_dir))
    return warehouse.landed_songs(wh)


def _parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_log.parse_lines(_lines(spark, data_dir), event_log.path_targets(_paths(spark, data_dir)))


def monthly_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """One load for each month in which files landed; what every table held after each."""
    wh = _warehouse(spark, "monthly-load")
    wh.reset()
    return warehouse.load_by_month(wh, _lines(spark, data_dir), _paths(spark, data_dir), _files(spark, data_dir))


def event_line_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log file: lines, and how many are blank, malformed, multiple, not_object,
    bad_value or loaded."""
    return event_log.validation_report(_parsed_lines(spark, data_dir))


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log file: events from earlier days and how late the file landed."""
    return event_log.late_event_report(_parsed_lines(spark, data_dir))


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the five star tables from the staging tables; their row counts afterwards."""
    wh = _warehouse(spark, "build-star")
    wh.reset(schemas.STAR_TABLES)
    warehouse.build_star(wh, _events(spark, data_dir), _catalog(spark, data_dir))
    return warehouse.star_counts(wh)


def rerun_star_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star twice without a reset: every star table holds each row twice."""
    wh = _warehouse(spark, "rerun-star")
    wh.reset(schemas.STAR_TABLES)
    events, catalog = _events(spark, data_dir), _catalog(spark, data_dir)
    warehouse.build_star(wh, events, catalog)
    warehouse.build_star(wh, events, catalog)
    return warehouse.star_counts(wh)


def etl_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset, stage raw events and songs, build the star, count and report.

    Fails with the staging error when the raw tables hold a bad line or file."""
    wh = _warehouse(spark, "etl")
    result = warehouse.run_etl(wh, _lines(spark, data_dir), _paths(spark, data_dir), _files(spark, data_dir))
    result.top_artists.collect()
    result.top_hours.collect()
    return result.counts


# Listening activity.

def artist_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.artist_play_counts(_events(spark, data_dir))


def hour_weekday_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.hour_weekday_traffic(_events(spark, data_dir))


def daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.daily_traffic(_events(spark, data_dir))


def weekly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.weekly_active_users(_events(spark, data_dir))


def plays_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.plays_by_level(_events(spark, data_dir))


def top_listener_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.top_listener_locations(_events(spark, data_dir))


def plays_by_user_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.plays_by_user_agent(_events(spark, data_dir))


def page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.page_counts(_events(spark, data_dir))


def gender_level_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.gender_level_mix(_events(spark, data_dir))


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.user_activity_summary(_events(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.session_summary(_events(spark, data_dir))


def repeat_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.repeat_listens(_events(spark, data_dir))


def error_rate_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.error_rate_by_day(_events(spark, data_dir))


def catalog_duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.catalog_duplicate_records(_catalog(spark, data_dir))


def artist_identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.artist_identity_conflicts(_catalog(spark, data_dir))


def dedupe_staged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.dedupe_events(_events(spark, data_dir))


def song_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.song_match_rate(_events(spark, data_dir), _catalog(spark, data_dir))


def unmatched_play_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.unmatched_play_titles(_events(spark, data_dir), _catalog(spark, data_dir))


def daily_new_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.daily_new_listeners(_events(spark, data_dir))


def registration_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.registration_cohort_retention(_events(spark, data_dir))


def churned_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.churned_users(_events(spark, data_dir))


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.upgrade_funnel(_events(spark, data_dir))


def top_artists_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.top_artists_per_location(_events(spark, data_dir))


def listening_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.listening_streaks(_events(spark, data_dir))


def identify_played_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.identify_played_songs(_events(spark, data_dir), _catalog(spark, data_dir))


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.peak_concurrent_plays(_events(spark, data_dir))


def monthly_artist_royalties(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.monthly_artist_royalties(_events(spark, data_dir))


def profile_staging_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps, variety and dominant values of every column of both staging tables."""
    parts = [profiles.profile_columns(tables.read(spark, data_dir, name), name) for name in ("listen_events", "song_catalog")]
    return parts[0].unionByName(parts[1])


def raw_json_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keys of the raw event and song files by kind of value, and whether loading uses them."""
    lines = profiles.json_key_report(_lines(spark, data_dir), "line", "event_log_lines", schemas.STAGING_EVENTS.fieldNames())
    return lines.unionByName(profiles.json_key_report(_files(spark, data_dir), "body", "song_files", schemas.STAGING_SONGS.fieldNames()))


def unusual_traffic_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.unusual_traffic_hours(_events(spark, data_dir))


def time_until_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    return cancellations.time_until_cancellation(_events(spark, data_dir))


def page_paths_before_cancelling(spark: SparkSession, data_dir: str) -> DataFrame:
    return cancellations.page_paths_before_cancelling(_events(spark, data_dir))


# Keeping the warehouse up to date.

def merge_user_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every listener's latest profile and level; a second merge of the same events
    changes nothing."""
    wh = _warehouse(spark, "merge-users")
    events = _events(spark, data_dir)
    warehouse.merge_users(wh, events)
    warehouse.merge_users(wh, events)
    return warehouse.user_dimension(wh)


def merge_song_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert one chosen catalog record per song id (merged twice: the rerun is a no-op)."""
    wh = _warehouse(spark, "merge-songs")
    catalog = _catalog(spark, data_dir)
    warehouse.merge_songs(wh, catalog)
    warehouse.merge_songs(wh, catalog)
    return wh.read("song_dimension")


def merge_artist_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert one majority row per artist id (merged twice: the rerun is a no-op)."""
    wh = _warehouse(spark, "merge-artists")
    catalog = _catalog(spark, data_dir)
    warehouse.merge_artists(wh, catalog, "catalog")
    warehouse.merge_artists(wh, catalog, "catalog")
    return wh.read("artist_dimension")


def incremental_event_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every log file not loaded before; the second run finds nothing new. Per file:
    good rows staged and bad lines set aside."""
    wh = _warehouse(spark, "incremental-events")
    lines, paths = _lines(spark, data_dir), _paths(spark, data_dir)
    warehouse.load_new_event_files(wh, lines, paths)
    warehouse.load_new_event_files(wh, lines, paths)
    return warehouse.loaded_event_files(wh)


# Per-listener timelines.

def sessionize_by_inactivity(spark: SparkSession, data_dir: str) -> DataFrame:
    return timelines.sessionize_by_inactivity(_events(spark, data_dir))


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return timelines.user_level_history(_events(spark, data_dir))


def songplay_level_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored song plays with the subscription interval that covers each."""
    return timelines.level_in_force(tables.read(spark, data_dir, "star_songplays"), user_level_history(spark, data_dir))


# Estimates and samples.

def approx_listeners_per_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_listeners_per_artist(_events(spark, data_dir))


def approx_daily_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_daily_distinct_users(_events(spark, data_dir))


def listeners_by_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated listeners of every range of dates, from stored daily summaries alone."""
    return sketches.listeners_by_date_range(written(sketches.daily_listener_sketches(_events(spark, data_dir)), "daily-listeners"))


def approx_session_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of app session duration (ms)."""
    sessions = activity.session_summary(_events(spark, data_dir))
    return sketches.approx_quantiles(sessions, "duration_ms", [0.5, 0.9, 0.99])


def approx_heavy_hitter_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_heavy_hitter_titles(_events(spark, data_dir))


def sample_events_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """5% of free-level and 1% of paid-level events, drawn from a fixed seed by what each row holds, so
    the sample does not depend on how the table is stored."""
    return sketches.sample_events_by_level(_events(spark, data_dir), seed=42)


# Streams: each runs until its input is consumed, then its current result is read back.

# Compressed input that one micro-batch takes.
BATCH_BYTES = 1 << 30


def _stream_dirs(spark: SparkSession, label: str) -> tuple[str, str]:
    root = new_work_dir(spark, label)
    return f"{root}/output", f"{root}/checkpoint"


def _event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_sources.listen_event_stream(spark, tables.table_path(data_dir, "listen_events"), BATCH_BYTES)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_event_log_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw log lines streamed into staging; good rows with their origin, bad lines aside."""
    out, checkpoint = _stream_dirs(spark, "stream-event-log")
    lines = stream_sources.event_log_line_stream(spark, tables.table_path(data_dir, "event_log_lines"), BATCH_BYTES)
    _run(streams.event_log_to_staging(lines, _paths(spark, data_dir), out, checkpoint))
    return streams.staged_rows(spark, out)


def stream_plays_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    out, checkpoint = _stream_dirs(spark, "stream-plays-per-minute")
    _run(streams.plays_per_minute(_event_stream(spark, data_dir), out, checkpoint))
    return streams.read_plays_per_minute(spark, out)


def stream_session_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    out, checkpoint = _stream_dirs(spark, "stream-sessions")
    _run(streams.session_windows(_event_stream(spark, data_dir), out, checkpoint))
    return streams.read_session_windows(spark, out)


def stream_artist_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    out, checkpoint = _stream_dirs(spark, "stream-artist-plays")
    _run(streams.artist_play_counts(_event_stream(spark, data_dir), out, checkpoint))
    return streams.read_artist_play_counts(spark, out)


def stream_song_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    out, checkpoint = _stream_dirs(spark, "stream-match-rate")
    _run(streams.song_match_rate(_event_stream(spark, data_dir), _catalog(spark, data_dir), out, checkpoint))
    return streams.read_song_match_rate(spark, out)


def stream_dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    out, checkpoint = _stream_dirs(spark, "stream-dedupe")
    _run(streams.dedupe_events(_event_stream(spark, data_dir), out, checkpoint))
    return streams.read_deduped_events(spark, out)


def stream_active_users_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    out, checkpoint = _stream_dirs(spark, "stream-active-users")
    _run(streams.active_users_sliding(_event_stream(spark, data_dir), out, checkpoint))
    return streams.read_active_users_sliding(spark, out)


def stream_upgrade_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    out, checkpoint = _stream_dirs(spark, "stream-upgrades")
    _run(streams.upgrade_conversions(_event_stream(spark, data_dir), out, checkpoint))
    return streams.read_upgrade_conversions(spark, out)


def stream_error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    out, checkpoint = _stream_dirs(spark, "stream-error-alerts")
    _run(streams.error_alerts(_event_stream(spark, data_dir), out, checkpoint))
    return streams.read_error_alerts(spark, out)


# Graphs.

def song_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return graphs.song_cooccurrence(_events(spark, data_dir))


def artist_colisten_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return graphs.colisten_components(_events(spark, data_dir))


def song_transition_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    return graphs.song_transition_pagerank(_events(spark, data_dir))


# Models.

def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listener's churn score from a model trained on 70% of listeners; the held-out ROC
    AUC is logged and kept in the metadata of the churn_score column."""
    scores, _ = models.churn_scores(_events(spark, data_dir))
    return scores


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.listener_segments(_events(spark, data_dir))


def als_song_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.song_recommendations(_events(spark, data_dir), _catalog(spark, data_dir))
