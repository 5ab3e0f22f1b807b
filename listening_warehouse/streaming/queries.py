"""Streaming queries over the event log, each with a reader of its current result.

Every query keeps its progress (offsets, and state for the stateful ones) in a checkpoint
folder on shared storage, so it can be stopped and restarted at any point; results equal the
batch computation over everything consumed so far. None of them uses a watermark: a row is
never dropped for arriving late, however far behind it is. State therefore grows with the
number of windows, sessions or distinct rows seen; ``session.build_session`` keeps it in the
RocksDB state store, and ``dedupe_events`` does so in any session.

Queries (start function / reader):

* ``event_log_to_staging`` / ``staged_rows``, ``quarantined_lines`` - parse raw log lines
  as the batch loaders do, good rows and bad lines into one exactly-once file sink;
* ``plays_per_minute`` - plays per aligned event-time minute;
* ``session_windows`` - per-listener sessions closed by 30 minutes of silence;
* ``artist_play_counts`` - running plays per reported artist;
* ``dedupe_events`` - each distinct event row once;
* ``song_match_rate`` - plays per date whose title is in the catalog;
* ``active_users_sliding`` - exact distinct listeners per 1-hour window every 15 minutes;
* ``upgrade_conversions`` - views of the Upgrade page with the upgrade submitted within a week;
* ``error_alerts``     - listeners who keep running into errors, until a day without one.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from .. import schemas
from ..functions import timeparts as tp
from ..functions.shipping import ship_by_value
from ..operators.activity import is_play
from . import sinks

ship_by_value(__name__)

EVENT_COLUMNS = [f.name for f in schemas.STAGING_EVENTS.fields]


def _start_time(df: DataFrame) -> DataFrame:
    return df.withColumn("start_time", tp.start_time("ts"))


# Raw log lines into staging.


def _landing(spark: SparkSession, out: str) -> DataFrame:
    from ..sources.tables import read_parquet_or_empty
    return read_parquet_or_empty(spark, out, schemas.EVENT_LANDING)


# Windowed and keyed counts.

PLAYS_PER_MINUTE = T.StructType([T.StructField("window_start", T.TimestampNTZType()),
                                 T.StructField("window_end", T.TimestampNTZType()),
                                 T.StructField("plays", T.LongType())])


def plays_per_minute(events: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    plays = _start_time(events.where(is_play() & F.col("ts").isNotNull()))
    counts = plays.groupBy(F.window("start_time", "1 minute").alias("w")).agg(F.count(F.lit(1)).alias("plays"))
    rows = counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "plays")
    return sinks.changelog(rows, out, checkpoint)


def read_plays_per_minute(spark: SparkSession, out: str) -> DataFrame:
    return sinks.read_changelog(spark, out, PLAYS_PER_MINUTE, ["window_start"])


ARTIST_PLAYS = T.StructType([T.StructField("artist", T.StringType()), T.StructField("plays", T.LongType())])


def artist_play_counts(events: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    plays = events.where(is_play() & F.col("artist").isNotNull())
    return sinks.changelog(plays.groupBy("artist").agg(F.count(F.lit(1)).alias("plays")), out, checkpoint)


def read_artist_play_counts(spark: SparkSession, out: str) -> DataFrame:
    return sinks.read_changelog(spark, out, ARTIST_PLAYS, ["artist"])


ACTIVE_USERS = T.StructType([T.StructField("window_start", T.TimestampNTZType()),
                             T.StructField("window_end", T.TimestampNTZType()),
                             T.StructField("active_users", T.LongType())])


def active_users_sliding(events: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Exact distinct listeners per [s, s + 1 hour) for s on 15-minute boundaries: (window,
    listener) pairs are deduplicated in state, then counted per window."""
    rows = _start_time(events.where(F.col("userId").isNotNull() & F.col("ts").isNotNull()))
    pairs = rows.select(F.window("start_time", "1 hour", "15 minutes").alias("w"), "userId").dropDuplicates()
    counts = pairs.groupBy("w").agg(F.count(F.lit(1)).alias("active_users"))
    out_rows = counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                             "active_users")
    return sinks.changelog(out_rows, out, checkpoint)


def read_active_users_sliding(spark: SparkSession, out: str) -> DataFrame:
    return sinks.read_changelog(spark, out, ACTIVE_USERS, ["window_start"])


MATCH_RATES = T.StructType([T.StructField("date", T.DateType()), T.StructField("plays", T.LongType()),
                            T.StructField("matched", T.LongType())])


def song_match_rate(events: DataFrame, catalog: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Plays per date and how many have a title of the catalog, which is complete from the start."""
    titles = catalog.where(F.col("title").isNotNull()).select(F.col("title").alias("song")).distinct().withColumn("_known", F.lit(1))
    plays = events.where(is_play() & F.col("ts").isNotNull()).select(tp.event_date("ts").alias("date"), "song")
    counts = plays.join(titles, "song", "left").groupBy("date").agg(F.count(F.lit(1)).alias("plays"), F.count("_known").alias("matched"))
    return sinks.changelog(counts, out, checkpoint)


def read_song_match_rate(spark: SparkSession, out: str) -> DataFrame:
    rates = sinks.read_changelog(spark, out, MATCH_RATES, ["date"])
    return rates.withColumn("match_rate", F.col("matched") / F.col("plays"))


# Deduplication.

def _row_digest() -> Column:
    """SHA-256 of an event row. Each value goes in with its length before it, so no two rows read the same."""
    def part(field: T.StructField) -> Column:
        # Adding zero turns -0.0 into the 0.0 that it equals.
        value = F.col(field.name) + F.lit(0.0) if isinstance(field.dataType, T.DoubleType) else F.col(field.name)
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.unhex(F.sha2(F.concat(*[part(field) for field in schemas.STAGING_EVENTS.fields]), 256))


def dedupe_events(events: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Emit a row unless an identical row (all 18 columns, NULLs equal) was emitted before.

    State holds a digest of 32 bytes for each distinct row, not the row."""
    rows = events.withColumn("_digest", _row_digest()).dropDuplicates(["_digest"]).drop("_digest")
    return sinks.append_files(rows, out, checkpoint, state_on_disk=True)


def read_deduped_events(spark: SparkSession, out: str) -> DataFrame:
    from ..sources.tables import read_parquet_or_empty
    return read_parquet_or_empty(spark, out, schemas.STAGING_EVENTS)


# Sessions.

SESSION_GAP_SECONDS = 30 * 60
ACTIVITY = T.StructType([
    T.StructField("user_id", T.IntegerType()),
    T.StructField("slot", T.LongType()),
    T.StructField("first_s", T.LongType()),
    T.StructField("last_s", T.LongType()),
    T.StructField("events", T.LongType()),
])


def session_windows(events: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Per-listener activity, from which ``read_session_windows`` tells the sessions.

    State is the first and last event and the count of each listener and aligned half hour. Events
    within one half hour are always less than 30 minutes apart, so they share a session whatever
    arrives later. A batch updates only the half hours it touches, and a busy listener's events
    are combined before the shuffle and spread over tasks by time."""
    second = F.expr("ts div 1000")
    rows = events.where(F.col("userId").isNotNull() & F.col("ts").isNotNull()).select(
        F.col("userId").alias("user_id"), (second - F.pmod(second, F.lit(SESSION_GAP_SECONDS))).alias("slot"), second.alias("second"))
    activity = rows.groupBy("user_id", "slot").agg(
        F.min("second").alias("first_s"), F.max("second").alias("last_s"), F.count(F.lit(1)).alias("events"))
    return sinks.changelog(activity, out, checkpoint)


def read_session_windows(spark: SparkSession, out: str) -> DataFrame:
    """user_id, session_start, session_end (last event + 30 minutes), events. A session starts 30
    minutes or more after the listener's previous event."""
    activity = sinks.read_changelog(spark, out, ACTIVITY, ["user_id", "slot"])
    # A listener has at most one row per half hour of the calendar.
    in_time = Window.partitionBy("user_id").orderBy("slot")
    silence = F.col("first_s") - F.lag("last_s").over(in_time)
    starts = activity.withColumn("_starts", F.coalesce(silence >= SESSION_GAP_SECONDS, F.lit(True)).cast("int"))
    sessions = starts.withColumn("_session", F.sum("_starts").over(in_time)).groupBy("user_id", "_session").agg(
        F.min("first_s").alias("start_s"), F.max("last_s").alias("last_s"), F.sum("events").alias("events"))
    seconds = F.expr("INTERVAL '1' SECOND")
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    return sessions.select(
        "user_id",
        (epoch + F.col("start_s") * seconds).alias("session_start"),
        (epoch + (F.col("last_s") + F.lit(SESSION_GAP_SECONDS)) * seconds).alias("session_end"),
        "events")


# Upgrades.

CONVERSION_MS = 7 * tp.MS_PER_DAY
CONVERSIONS = T.StructType([T.StructField("user_id", T.IntegerType()), T.StructField("view_ms", T.LongType()),
                            T.StructField("submit_ms", T.LongType())])


def upgrade_conversions(events: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Pair views of the Upgrade page with the listener's submissions up to a week later, as either arrives.

    The join keeps both sides in its state, so a view waits for its submission over any number of restarts and
    a late view finds one that came before it. Both meet by listener and week, a submission in its own week
    and the one before, which spreads a listener's state. Each view is also written on its own, as unanswered."""
    known = events.where(F.col("userId").isNotNull() & F.col("ts").isNotNull())
    week = F.floor(F.col("ts") / F.lit(CONVERSION_MS))
    views = known.where(F.col("page") == "Upgrade").select(F.col("userId").alias("user_id"), F.col("ts").alias("view_ms"), week.alias("week"))
    submits = known.where(F.col("page") == "Submit Upgrade").select(
        F.col("userId").alias("submitter"), F.col("ts").alias("submit_ms"), F.explode(F.array(week, week - 1)).alias("submit_week"))
    pairs = views.join(submits, (F.col("user_id") == F.col("submitter")) & (F.col("week") == F.col("submit_week"))
                       & (F.col("submit_ms") - F.col("view_ms")).between(0, CONVERSION_MS))
    unanswered = views.withColumn("submit_ms", F.lit(None).cast("long"))
    names = CONVERSIONS.fieldNames()
    return sinks.append_files(pairs.select(*names).unionByName(unanswered.select(*names)), out, checkpoint)


def read_upgrade_conversions(spark: SparkSession, out: str) -> DataFrame:
    """Each view so far with the first submission within a week, NULL if there is none."""
    from ..sources.tables import read_parquet_or_empty
    return read_parquet_or_empty(spark, out, CONVERSIONS).groupBy("user_id", "view_ms").agg(F.min("submit_ms").alias("submit_ms"))


# Errors.

ALERT_GAP_MS = tp.MS_PER_DAY
BURSTS = T.StructType([T.StructField("user_id", T.IntegerType()), *[
    T.StructField(name, T.LongType()) for name in ("first_ms", "opened_ms", "closed_ms", "errors")]])
_BURST_STATE = T.StructType([T.StructField(name, T.ArrayType(T.LongType())) for name in ("first", "second", "last", "errors")])


def _with_error(bursts: list[tuple], ts: int) -> list[tuple]:
    """``bursts`` (first, second, last, errors) with one more error, which may extend one or join two."""
    near = [b for b in bursts if b[0] - ALERT_GAP_MS <= ts <= b[2] + ALERT_GAP_MS]
    times = sorted([ts, *[t for b in near for t in b[:2] if t is not None]])
    joined = (times[0], times[1] if near else None, max([ts, *[b[2] for b in near]]), 1 + sum(b[3] for b in near))
    return [*[b for b in bursts if b not in near], joined]


def _follow_errors(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Update one listener's bursts; emit those that changed, and those that others swallowed with 0 errors."""
    before = list(zip(*state.get)) if state.exists else []
    bursts = before
    for batch in batches:
        for ts in batch["ts"].tolist():
            bursts = _with_error(bursts, ts)
    state.update(tuple(list(column) for column in zip(*bursts)))
    alerts = {b[0]: b for b in bursts if b[3] > 1}
    rows = [(key[0], b[0], b[1], b[2] + ALERT_GAP_MS, b[3]) for b in alerts.values() if b not in before]
    rows += [(key[0], b[0], b[1], b[2] + ALERT_GAP_MS, 0) for b in before if b[3] > 1 and b[0] not in alerts]
    yield pd.DataFrame(rows, columns=BURSTS.fieldNames())


def error_alerts(events: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Raise an alert at a listener's second error within a day, and keep it open until a day has passed without one.

    State holds each listener's bursts of errors, a few numbers each. An alert is written when it opens, with
    the time at which it closes, and again whenever another error puts that off or a late one joins two alerts.
    Repeated deliveries of an error are dropped first."""
    errors = events.where((F.col("status") == 404) & F.col("userId").isNotNull() & F.col("ts").isNotNull()) \
        .select("userId", "ts").dropDuplicates()
    bursts = errors.groupBy("userId").applyInPandasWithState(_follow_errors, BURSTS, _BURST_STATE, "update", GroupStateTimeout.NoTimeout)
    return sinks.changelog(bursts, out, checkpoint)


def read_error_alerts(spark: SparkSession, out: str) -> DataFrame:
    """user_id, opened_ms, closed_ms and errors of each alert so far."""
    bursts = sinks.read_changelog(spark, out, BURSTS, ["user_id", "first_ms"])
    return bursts.where("errors > 1").select("user_id", "opened_ms", "closed_ms", "errors")
