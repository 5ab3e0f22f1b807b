"""Declared schemas of the staging, star and side tables.

Every column is nullable; nothing is inferred from data.
"""

from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
TS_NTZ = T.TimestampNTZType()


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Events staging table: one row per logged app event, columns in load order.
STAGING_EVENTS = _struct(
    ("artist", S), ("auth", S), ("firstName", S), ("gender", S), ("itemInSession", I),
    ("lastName", S), ("length", D), ("level", S), ("location", S), ("method", S),
    ("page", S), ("registration", L), ("sessionId", I), ("song", S), ("status", I),
    ("ts", L), ("userAgent", S), ("userId", I),
)

# Catalog staging table: one row per song record.
STAGING_SONGS = _struct(
    ("num_songs", I), ("artist_id", S), ("artist_latitude", D), ("artist_longitude", D),
    ("artist_location", S), ("artist_name", S), ("song_id", S), ("title", S),
    ("duration", D), ("year", I),
)

SONGPLAYS = _struct(
    ("songplay_id", L), ("start_time", TS_NTZ), ("user_id", I), ("level", S), ("song_id", S),
    ("artist_id", S), ("session_id", I), ("location", S), ("user_agent", S),
)

USERS = _struct(("user_id", I), ("first_name", S), ("last_name", S), ("gender", S), ("level", S))

SONGS = _struct(("song_id", S), ("title", S), ("artist_id", S), ("year", I), ("duration", D))

# "lattitude" is the published column name of the artist table.
ARTISTS = _struct(("artist_id", S), ("name", S), ("location", S), ("lattitude", D), ("longitude", D))

TIME = _struct(
    ("start_time", TS_NTZ), ("hour", I), ("day", I), ("week", I), ("month", I), ("year", I),
    ("weekday", I),
)

# Raw inputs.
EVENT_LOG_LINES = _struct(("file_path", S), ("line_no", I), ("line", S), ("file_mtime", T.TimestampType()))
SONG_FILES = _struct(("file_path", S), ("body", S), ("file_mtime", T.TimestampType()))
EVENT_JSON_PATHS = _struct(("position", I), ("path", S))

# Quarantine tables for rejected raw input.
EVENT_QUARANTINE = _struct(("file_path", S), ("line_no", I), ("line", S), ("reason", S))
SONG_QUARANTINE = _struct(("file_path", S), ("body", S), ("reason", S))

# Upserted one-row-per-key dimensions. The user dimension keeps the event order of the row
# it was taken from, so a later merge can tell whether an incoming row is newer.
USERS_LATEST = _struct(
    ("user_id", I), ("first_name", S), ("last_name", S), ("gender", S), ("level", S),
    ("last_seen", TS_NTZ), ("last_ts", L), ("last_session_id", I), ("last_item_in_session", I),
)
USERS_LATEST_COLUMNS = ["user_id", "first_name", "last_name", "gender", "level", "last_seen"]
SONGS_BY_ID = SONGS
ARTISTS_BY_ID = ARTISTS
# How many catalog records gave an artist each name, location and pair of coordinates.
ARTIST_VALUES = _struct(("artist_id", S), ("kind", S), ("value", S), ("lattitude", D), ("longitude", D), ("records", L))

# Raw event files already loaded by incremental loads, with their line outcomes.
LOADED_FILES = _struct(("file_path", S), ("loaded_rows", L), ("rejected_lines", L))

# Landing tables of the quarantining loads: staged rows with their origin and rejected input
# with a reason, in one table split by ``outcome`` ('staged' / 'quarantined').
EVENT_LANDING = T.StructType(
    [T.StructField("file_path", S), T.StructField("line_no", I)] + list(STAGING_EVENTS.fields)
    + [T.StructField("line", S), T.StructField("reason", S), T.StructField("outcome", S)])
SONG_LANDING = T.StructType(
    [T.StructField("file_path", S)] + list(STAGING_SONGS.fields)
    + [T.StructField("body", S), T.StructField("reason", S), T.StructField("outcome", S)])

# The seven warehouse tables, in creation order.
WAREHOUSE_TABLES = {
    "staging_events_table": STAGING_EVENTS,
    "staging_songs_table": STAGING_SONGS,
    "songplay_table": SONGPLAYS,
    "user_table": USERS,
    "song_table": SONGS,
    "artist_table": ARTISTS,
    "time_table": TIME,
}

STAR_TABLES = ("songplay_table", "user_table", "song_table", "artist_table", "time_table")


def with_lineage(schema: T.StructType, *lead) -> T.StructType:
    """Prefix ``schema`` with lineage columns such as (file_path, line_no)."""
    return T.StructType([T.StructField(n, t, True) for n, t in lead] + list(schema.fields))

# Every table a warehouse can hold, by name.
ALL_TABLES = dict(WAREHOUSE_TABLES)
ALL_TABLES.update({
    "event_landing": EVENT_LANDING,
    "song_landing": SONG_LANDING,
    "loaded_event_files": LOADED_FILES,
    "user_dimension": USERS_LATEST,
    "song_dimension": SONGS_BY_ID,
    "artist_dimension": ARTISTS_BY_ID,
    "artist_values": ARTIST_VALUES,
})

# Tables stored split by these columns (the landing tables by outcome).
PARTITION_COLUMNS = {"event_landing": ["outcome"], "song_landing": ["outcome"]}
