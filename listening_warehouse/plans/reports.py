"""Row counts and top-k reports over the star (or straight from staging).

Every report that counts join rows aggregates each side by its join key first and multiplies
the counts after the join (``count_join``). That gives exactly the row count of the plain
join, but the shuffle carries one row per key instead of one per fact row, and a hot key
collapses map-side instead of landing in one task.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import timeparts as tp


def _cols(items) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def count_join(left: DataFrame, right: DataFrame, left_on: Sequence[str], right_on: Sequence[str],
               left_by: Sequence[str] = (), right_by: Sequence[str] = (), name: str = "n",
               left_weight: str | None = None, right_weight: str | None = None,
               how: str = "inner") -> DataFrame:
    """Rows of ``left JOIN right ON left_on = right_on`` counted per ``left_by + right_by``.

    ``left_weight`` / ``right_weight`` name columns holding row multiplicities, for inputs
    that are already counted. ``how`` is ``inner`` or ``left``; with ``left`` an unmatched
    left row counts once, and NULL keys on the left are kept (they never match).
    """
    lk = [f"_lk{i}" for i in range(len(left_on))]
    rk = [f"_rk{i}" for i in range(len(right_on))]
    lw = F.col(left_weight) if left_weight else F.lit(1)
    rw = F.col(right_weight) if right_weight else F.lit(1)
    lsel = left.select(*[F.col(c).alias(a) for c, a in zip(left_on, lk)], *left_by, lw.alias("_lw"))
    rsel = right.select(*[F.col(c).alias(a) for c, a in zip(right_on, rk)], *right_by, rw.alias("_rw"))
    if how == "inner":
        lsel = lsel.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in lk]))
    rsel = rsel.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in rk]))
    lagg = lsel.groupBy(*lk, *left_by).agg(F.sum("_lw").alias("_ln"))
    ragg = rsel.groupBy(*rk, *right_by).agg(F.sum("_rw").alias("_rn"))
    cond = reduce(lambda a, b: a & b, [F.col(a) == F.col(b) for a, b in zip(lk, rk)])
    joined = lagg.join(ragg, cond, how)
    weight = F.col("_ln") * (F.coalesce(F.col("_rn"), F.lit(1)) if how == "left" else F.col("_rn"))
    return joined.groupBy(*left_by, *right_by).agg(F.sum(weight).cast("long").alias(name))


def top_k(df: DataFrame, keys: Sequence[str], count_col: str, k: int | None) -> DataFrame:
    """Order by count descending, ties by the keys ascending with NULL last; keep ``k``."""
    ordered = df.orderBy(F.col(count_col).desc(), *[F.col(c).asc_nulls_last() for c in keys])
    return ordered.limit(k) if k is not None else ordered


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One (table_name, row_count) row per named DataFrame; all-NULL rows and repeats count."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), F.col("row_count").cast("long"))
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


# Reports over stored star tables.

def top_artists(songplays: DataFrame, artists: DataFrame, k: int = 5) -> DataFrame:
    """Artist names with the most song plays; a play counts once per artist dimension row."""
    counts = count_join(songplays, artists, ["artist_id"], ["artist_id"], right_by=["name"],
                        name="songplay_count")
    return top_k(counts.withColumnRenamed("name", "artist_name"), ["artist_name"], "songplay_count", k)


def top_hours(songplays: DataFrame, time: DataFrame, k: int = 5) -> DataFrame:
    """Hours of day with the most fact rows, joined to the time table on start_time."""
    counts = count_join(songplays, time, ["start_time"], ["start_time"], right_by=["hour"],
                        name="songplay_count")
    return top_k(counts, ["hour"], "songplay_count", k)


def top_weekdays(songplays: DataFrame, time: DataFrame, k: int = 7) -> DataFrame:
    """Fact rows per weekday (0 = Sunday), busiest first."""
    counts = count_join(songplays, time, ["start_time"], ["start_time"], right_by=["weekday"],
                        name="songplay_count")
    return top_k(counts, ["weekday"], "songplay_count", k)


# The same answers computed straight from the staging tables. The fact table is an event
# left-joined to every catalog record of its title, so "fact rows per X" is the event count
# per (X, title) times max(1, catalog records of that title).

def title_multiplicity(catalog: DataFrame) -> DataFrame:
    """(title, records) for every non-NULL catalog title."""
    return (catalog.where(F.col("title").isNotNull()).groupBy("title")
            .agg(F.count(F.lit(1)).alias("records")))


def fact_rows_by(events: DataFrame, catalog: DataFrame, by: dict[str, Column]) -> DataFrame:
    """Fact-row counts grouped by event-side expressions ``by`` (name -> column)."""
    grouped = events.select(*[c.alias(n) for n, c in by.items()], F.col("song"))
    return count_join(grouped, title_multiplicity(catalog), ["song"], ["title"],
                      left_by=list(by), name="n", right_weight="records", how="left")


def fact_row_count(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """One-row DataFrame: number of fact rows the events and catalog produce."""
    return fact_rows_by(events, catalog, {}).agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("row_count"))


def matched_fact_rows_by(events: DataFrame, catalog: DataFrame, by: Sequence[str | Column],
                         names: Sequence[str]) -> DataFrame:
    """Fact rows with a catalog match, grouped by catalog-side expressions ``by``."""
    right = catalog.select(F.col("title"), *[c.alias(n) if not isinstance(c, str) else F.col(c)
                                             for c, n in zip(_cols(by), names)])
    return count_join(events, right, ["song"], ["title"], right_by=list(names), name="n")


def top_artists_from_staging(events: DataFrame, catalog: DataFrame, artists: DataFrame,
                             k: int = 5) -> DataFrame:
    per_artist = matched_fact_rows_by(events, catalog, ["artist_id"], ["artist_id"])
    counts = count_join(per_artist, artists, ["artist_id"], ["artist_id"], right_by=["name"],
                        name="songplay_count", left_weight="n")
    return top_k(counts.withColumnRenamed("name", "artist_name"), ["artist_name"], "songplay_count", k)


def _dated(events: DataFrame) -> DataFrame:
    return events.where(F.col("ts").isNotNull())


def top_hours_from_staging(events: DataFrame, catalog: DataFrame, k: int = 5) -> DataFrame:
    st = tp.start_time("ts")
    counts = fact_rows_by(_dated(events), catalog, {"hour": tp.hour(st).cast("int")})
    return top_k(counts.withColumnRenamed("n", "songplay_count"), ["hour"], "songplay_count", k)


def hourly_traffic_by_level(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Fact rows per subscription level and hour of day, all hours kept."""
    counts = fact_rows_by(_dated(events), catalog, {"level": F.col("level"), "hour": tp.hour(tp.start_time("ts")).cast("int")})
    return counts.withColumnRenamed("n", "songplay_count")


def traffic_rollup(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Fact rows and exact distinct listeners per hour, day, month, year and over all time, each by
    subscription level and over all levels. Columns that a total runs over are NULL.

    Fact rows are first added up per listener and hour. Each listener then counts once per total, so
    no total, the grand one included, gathers its listeners in one task."""
    st = tp.start_time("ts")
    time = {"year": tp.year(st), "month": tp.month(st), "day": tp.day(st), "hour": tp.hour(st)}
    by = {**{name: part.cast("int") for name, part in time.items()}, "level": F.col("level"), "user_id": F.col("userId")}
    hourly = fact_rows_by(_dated(events), catalog, by)
    grains = [[*list(time)[:n], *level, "user_id"] for n in range(len(time) + 1) for level in ([], ["level"])]
    per_listener = hourly.groupingSets([[F.col(c) for c in grain] for grain in grains], *[F.col(c) for c in by]) \
        .agg(F.sum("n").alias("n"), F.grouping_id().alias("_grain"))
    return per_listener.groupBy("_grain", *time, "level").agg(
        F.sum("n").cast("long").alias("songplay_count"), F.count("user_id").alias("listeners")).drop("_grain")


def top_artists_by_week(events: DataFrame, catalog: DataFrame, artists: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most played artist names of each ISO week, ranked as ``top_artists`` ranks them."""
    week = ["iso_year", "iso_week"]
    st = tp.start_time("ts")
    dated = _dated(events).select("song", tp.iso_week_year(st).alias("iso_year"), tp.iso_week(st).cast("int").alias("iso_week"))
    per_artist = count_join(dated, catalog, ["song"], ["title"], left_by=week, right_by=["artist_id"])
    counts = count_join(per_artist, artists, ["artist_id"], ["artist_id"], left_by=week, right_by=["name"],
                        name="songplay_count", left_weight="n")
    order = Window.partitionBy(*week).orderBy(F.desc("songplay_count"), F.asc_nulls_last("name"))
    return counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select(*week, "rank", F.col("name").alias("artist_name"), "songplay_count")


def top_weekdays_from_staging(events: DataFrame, catalog: DataFrame, k: int = 7) -> DataFrame:
    st = tp.start_time("ts")
    counts = fact_rows_by(_dated(events), catalog, {"weekday": tp.weekday(st).cast("int")})
    return top_k(counts.withColumnRenamed("n", "songplay_count"), ["weekday"], "songplay_count", k)


def top_songs_from_staging(events: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    counts = matched_fact_rows_by(events, catalog.where(F.col("song_id").isNotNull()), ["song_id"], ["song_id"])
    return top_k(counts.withColumnRenamed("n", "songplay_count"), ["song_id"], "songplay_count", k)


def plays_by_release_decade(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Matched fact rows per release decade of the matched record (NULL for year 0 / NULL)."""
    y = F.col("year")
    decade = F.when(y.isNull() | (y == 0), F.lit(None)).otherwise(y - (y % F.lit(10))).cast("int")
    counts = matched_fact_rows_by(events, catalog, [decade], ["decade"])
    return counts.withColumnRenamed("n", "songplay_count")


def star_integrity(songplays: DataFrame, artists: DataFrame, times: DataFrame) -> DataFrame:
    """Per star build: fact rows, and how many lack the time row or the artist row they name.

    Fact rows are counted before each join and again after it, so neither a popular artist nor the
    many rows without one meet in one task."""
    facts = songplays.groupBy("build_id", "start_time", "artist_id").agg(F.count(F.lit(1)).alias("n"))
    held_times = times.select("build_id", "start_time").distinct().withColumn("_time", F.lit(True))
    held_artists = artists.select("build_id", "artist_id").distinct().withColumn("_artist", F.lit(True))
    no_time = F.col("start_time").isNotNull() & F.col("_time").isNull()
    timed = facts.join(held_times, ["build_id", "start_time"], "left").groupBy("build_id", "artist_id").agg(
        F.sum("n").alias("n"), F.sum(F.when(no_time, F.col("n")).otherwise(0)).alias("no_time"))
    no_artist = F.col("artist_id").isNotNull() & F.col("_artist").isNull()
    return timed.join(held_artists, ["build_id", "artist_id"], "left").groupBy("build_id").agg(
        F.sum("n").alias("songplays"), F.sum("no_time").alias("missing_time"),
        F.sum(F.when(no_artist, F.col("n")).otherwise(0)).alias("missing_artist"),
        F.sum(F.when(no_artist, F.col("n")).otherwise(F.col("no_time"))).alias("incomplete"))
