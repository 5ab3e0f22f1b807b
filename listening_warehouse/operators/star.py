"""Star-schema transforms: staging tables in, fact and dimension rows out.

* songplays: every event (no page filter) left-joined to catalog records of the same exact
  title; an event yields max(1, matching records) rows.
* users / artists: whole-row DISTINCT, so ids are not unique.
* songs: a projection of every catalog record, duplicates kept.
* time: one row per distinct event second with calendar parts.

Each function returns a lazy DataFrame in the target table's column order; the caller writes
or aggregates it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import timeparts as tp
from ..functions.keys import dense_ids
from . import joins

FACT_COLUMNS = ["start_time", "user_id", "level", "song_id", "artist_id", "session_id",
                "location", "user_agent"]


# What a fact row tells of its event.
EVENT_PART = [c for c in FACT_COLUMNS if c not in ("song_id", "artist_id")]


def event_parts(events: DataFrame) -> DataFrame:
    """``EVENT_PART`` of every event, and the title it names as ``_song``."""
    return events.select(
        tp.start_time("ts").alias("start_time"),
        F.col("userId").alias("user_id"),
        "level",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
        F.col("song").alias("_song"),
    )


def _records(catalog: DataFrame) -> DataFrame:
    return catalog.select(F.col("title").alias("_title"), "song_id", "artist_id")


def songplays(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Song-play fact rows without ids (see ``with_songplay_ids``)."""
    joined = joins.left_join_balanced(event_parts(events), _records(catalog), "_song", "_title")
    return joined.select(*FACT_COLUMNS)


def matched_songplays(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """The rows of ``songplays`` that come from a catalog record."""
    return event_parts(events).join(_records(catalog), F.col("_song") == F.col("_title")).select(*FACT_COLUMNS)


def with_songplay_ids(facts: DataFrame, start=0) -> DataFrame:
    """Fact rows with a dense, reproducible ``songplay_id`` from ``start``."""
    return dense_ids(facts.select(*FACT_COLUMNS), "songplay_id", start=start)


def users(events: DataFrame) -> DataFrame:
    """Distinct (user, first name, last name, gender, level) tuples; NULLs compare equal."""
    return events.select(
        F.col("userId").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
    ).distinct()


def songs(catalog: DataFrame) -> DataFrame:
    """Every catalog record projected to the song columns; duplicates kept."""
    return catalog.select("song_id", "title", "artist_id", "year", "duration")


def artists(catalog: DataFrame) -> DataFrame:
    """Distinct (id, name, location, latitude, longitude) tuples of the catalog."""
    return catalog.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("lattitude"),
        F.col("artist_longitude").alias("longitude"),
    ).distinct()


def event_seconds(events: DataFrame) -> DataFrame:
    """Distinct event seconds (one column ``start_time``; NULL ts gives one NULL row)."""
    return events.select(tp.start_time("ts").alias("start_time")).distinct()


def time_rows(seconds: DataFrame) -> DataFrame:
    """Calendar parts for a DataFrame of ``start_time`` values."""
    st = F.col("start_time")
    return seconds.select(st, *tp.time_parts(st))


def time(events: DataFrame) -> DataFrame:
    """Time dimension: distinct event seconds first (one-column shuffle), then their parts."""
    return time_rows(event_seconds(events))
