"""One-row-per-key dimensions and how they absorb new input.

The star's own user and artist tables are whole-row DISTINCT, so a key can have several rows.
These operators build the keyed versions a data team usually wants next to them:

* users: each listener's latest profile and level, "latest" being the greatest
  (ts, sessionId, itemInSession) of the listener's events;
* songs: one record per song id, the smallest by (title, artist_id, year, duration) with NULL
  last when records disagree;
* artists: per artist id the majority name, place and coordinates.

Every choice is an aggregate that Spark combines map-side (max / min of a struct, counts), so
a key holding a large share of the rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions import timeparts as tp

USER_ORDER = ["last_ts", "last_session_id", "last_item_in_session"]
USER_PROFILE = ["first_name", "last_name", "gender", "level"]


def _latest_by_user(rows: DataFrame) -> DataFrame:
    """Per user_id the row with the greatest event order; ties broken by the profile values so
    that the pick does not depend on input order."""
    best = F.max(F.struct(*[F.col(c) for c in USER_ORDER + USER_PROFILE])).alias("_best")
    picked = rows.groupBy("user_id").agg(best)
    return picked.select(
        "user_id", *[F.col(f"_best.{c}").alias(c) for c in USER_ORDER + USER_PROFILE]).select(
        "user_id", *USER_PROFILE, tp.start_time("last_ts").alias("last_seen"),
        "last_ts", "last_session_id", "last_item_in_session")


def latest_users(events: DataFrame) -> DataFrame:
    """Candidate dimension rows from events with a user and a time (full stored schema)."""
    rows = events.where(F.col("userId").isNotNull() & F.col("ts").isNotNull()).select(
        F.col("userId").alias("user_id"),
        F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
        "gender", "level",
        F.col("ts").alias("last_ts"), F.col("sessionId").alias("last_session_id"),
        F.col("itemInSession").alias("last_item_in_session"))
    return _latest_by_user(rows)


def merge_latest_users(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert by user_id: a stored user changes only when the incoming row is later.

    Taking the maximum over stored and incoming rows together makes the merge idempotent and
    independent of how events are split into batches."""
    cols = [f.name for f in schemas.USERS_LATEST.fields]
    return _latest_by_user(current.select(*cols).unionByName(incoming.select(*cols)))


def _nulls_last(c: str) -> list[Column]:
    return [F.col(c).isNull(), F.col(c)]


def chosen_songs(catalog: DataFrame) -> DataFrame:
    """One record per non-NULL song_id: the smallest by (title, artist_id, year, duration),
    NULL last, strings in code-point order."""
    order = [x for c in ("title", "artist_id", "year", "duration") for x in _nulls_last(c)]
    names = [f"_k{i}" for i in range(len(order))]
    picked = (catalog.where(F.col("song_id").isNotNull())
              .groupBy("song_id")
              .agg(F.min(F.struct(*[c.alias(n) for c, n in zip(order, names)])).alias("_min")))
    return picked.select("song_id", F.col("_min._k1").alias("title"), F.col("_min._k3").alias("artist_id"),
                         F.col("_min._k5").alias("year"), F.col("_min._k7").alias("duration"))


def artist_values(catalog: DataFrame) -> DataFrame:
    """How many records give each artist_id a name, a non-empty location and a pair of coordinates.
    A row of kind 'id' stands for the artist itself, who may have none of them."""
    def value(kind: str, text: Column, latitude: Column, longitude: Column, given: Column) -> Column:
        return F.when(given, F.struct(F.lit(kind).alias("kind"), text.cast("string").alias("value"),
                                      latitude.cast("double").alias("lattitude"), longitude.cast("double").alias("longitude")))
    name, place = F.col("artist_name"), F.col("artist_location")
    latitude, longitude, none = F.col("artist_latitude"), F.col("artist_longitude"), F.lit(None)
    values = F.array_compact(F.array(
        value("id", none, none, none, F.lit(True)), value("name", name, none, none, name.isNotNull()),
        value("location", place, none, none, place != ""),
        value("coordinates", none, latitude, longitude, latitude.isNotNull() & longitude.isNotNull())))
    return catalog.where(F.col("artist_id").isNotNull()).select("artist_id", F.inline(values)) \
        .groupBy("artist_id", "kind", "value", "lattitude", "longitude").agg(F.count(F.lit(1)).alias("records"))


def add_artist_values(current: DataFrame, incoming: DataFrame) -> DataFrame:
    return current.unionByName(incoming).groupBy("artist_id", "kind", "value", "lattitude", "longitude") \
        .agg(F.sum("records").alias("records"))


def majority_artists(values: DataFrame) -> DataFrame:
    """One row per artist_id: the most frequent name, location and pair of coordinates, ties to the
    smallest, each NULL when the artist has none."""
    def first(kind: str, *columns: str) -> Column:
        return F.min(F.when(F.col("kind") == kind, F.struct(F.negative("records").alias("_n"), *columns))).alias(f"_{kind}")
    best = values.groupBy("artist_id").agg(
        first("name", "value"), first("location", "value"), first("coordinates", "lattitude", "longitude"))
    return best.select("artist_id", F.col("_name.value").alias("name"), F.col("_location.value").alias("location"),
                       "_coordinates.lattitude", "_coordinates.longitude")


def replace_by_key(current: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Upsert: incoming rows replace stored rows of the same key; other stored rows stay."""
    kept = current.join(incoming.select(key), key, "left_anti")
    return kept.unionByName(incoming.select(*current.columns))
