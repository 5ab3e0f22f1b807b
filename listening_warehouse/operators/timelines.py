"""Per-listener timelines: inactivity sessions, subscription-level history and the level in force at a time.

Both walk each listener's events in time order with the bucketed operators of ``sequences``,
so the busiest listener is spread over many tasks (one per hour of their activity) rather
than sorted by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import timeparts as tp
from ..session import written
from .activity import is_play
from .sequences import running_count, time_bucket, with_neighbor

INACTIVITY_MS = 30 * 60 * 1000


def sessionize_by_inactivity(events: DataFrame, gap_ms: int = INACTIVITY_MS) -> DataFrame:
    """Sessions of each listener split by more than ``gap_ms`` without events (a gap of
    exactly ``gap_ms`` stays in the session), ignoring the app's session ids.

    Exact repeats of a row count once. One row per session: user_id, session_index (1, 2, ...
    in time order), start_ms, end_ms, events and plays.
    """
    rows = events.where(F.col("userId").isNotNull() & F.col("ts").isNotNull()).distinct()
    # One row per (listener, ts): the order walk only needs distinct times.
    per_ts = rows.groupBy(F.col("userId").alias("user_id"), "ts").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.when(is_play(), 1).otherwise(0)).alias("n_plays"))
    # One named hour column for both ordered steps: the second reuses the first's partitioning.
    per_ts = per_ts.withColumn("_hour", time_bucket("ts"))
    linked = with_neighbor(per_ts, ["user_id"], ["ts"], "_hour", ["ts"])
    flagged = linked.withColumn(
        "_starts", F.col("prev_ts").isNull() | ((F.col("ts") - F.col("prev_ts")) > F.lit(gap_ms)))
    numbered = running_count(flagged, ["user_id"], ["ts"], "_hour", "_starts", "session_index")
    return numbered.groupBy("user_id", F.col("session_index").cast("int").alias("session_index")).agg(
        F.min("ts").alias("start_ms"), F.max("ts").alias("end_ms"),
        F.sum("n").cast("long").alias("events"), F.sum("n_plays").cast("long").alias("plays"))


def user_level_history(events: DataFrame) -> DataFrame:
    """Each listener's level as dated intervals, one per stretch of unchanged level.

    Events are ordered per listener by (ts, sessionId, itemInSession); an interval starts at
    the first event and wherever the level differs from the previous event's. valid_to is the
    next interval's valid_from (NULL for the current one).
    """
    order = ["ts", "sessionId", "itemInSession", "level"]
    rows = (events.where(F.col("userId").isNotNull() & F.col("ts").isNotNull() & F.col("level").isNotNull())
            .select(F.col("userId").alias("user_id"), *order).distinct()
            .withColumn("_hour", time_bucket("ts")))
    linked = with_neighbor(rows, ["user_id"], order, "_hour", ["level"])
    starts = linked.where(F.col("prev_level").isNull() | (F.col("prev_level") != F.col("level"))).drop("prev_level")
    chained = with_neighbor(starts, ["user_id"], order, "_hour", ["ts"], direction="next")
    return chained.select(
        "user_id", "level",
        tp.start_time("ts").alias("valid_from"),
        tp.start_time("next_ts").alias("valid_to"),
        F.col("next_ts").isNull().alias("is_current"))


def level_in_force(songplays: DataFrame, history: DataFrame) -> DataFrame:
    """Each row of ``songplays`` with the interval of ``history`` (see ``user_level_history``) that covers its
    start_time: level_in_force, valid_from, valid_to, and whether the stored level agrees.

    An interval covers its start but not its end. All four are NULL where none does: for rows without
    listener or time, unknown listeners and plays before the first interval. Plays meet intervals by
    listener and day: those that start on the day, and the one carried into it. So a busy listener is
    spread over tasks, and a long interval isn't repeated for each of its days.
    """
    day = F.to_date("valid_from")
    spans = written(history.where(F.col("valid_to").isNull() | (F.col("valid_from") < F.col("valid_to"))).select(
        F.col("user_id").cast("long").alias("user_id"), F.col("level").alias("level_in_force"), "valid_from", "valid_to"), "levels")
    placed = F.col("user_id").isNotNull() & F.col("start_time").isNotNull()
    plays = songplays.select("songplay_id", "user_id", "start_time", "level")
    timed = plays.where(placed).withColumn("_day", F.to_date("start_time"))
    span = F.struct("valid_from", "valid_to", "level_in_force")
    started = spans.select("user_id", day.alias("_day"), span.alias("_span"))
    visited = timed.select("user_id", "_day", F.lit(None).cast(started.schema["_span"].dataType).alias("_span")).distinct()
    before = Window.partitionBy("user_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = started.unionByName(visited).groupBy("user_id", "_day").agg(F.max("_span").alias("_newest")) \
        .select("user_id", "_day", F.last("_newest", ignorenulls=True).over(before).alias("_span"))
    covering = started.unionByName(carried.where(F.col("_span").isNotNull())).select("user_id", "_day", "_span.*")
    inside = (F.col("start_time") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("start_time") < F.col("valid_to")))
    joined = timed.alias("p").join(
        covering.alias("s"), (F.col("p.user_id") == F.col("s.user_id")) & (F.col("p._day") == F.col("s._day")) & inside, "left")
    found = joined.select("songplay_id", "p.user_id", "start_time", "level", "level_in_force", "valid_from", "valid_to")
    every = found.unionByName(plays.where(~placed), allowMissingColumns=True)
    return every.withColumn("agrees", F.col("level") == F.col("level_in_force"))
