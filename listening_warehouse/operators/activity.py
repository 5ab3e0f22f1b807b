"""Listening-activity reports over the events staging table.

A *play* is an event with page 'NextSong' (exact). Strings compare exactly everywhere.
Distinct counts are grouped aggregations, so a hot listener or artist is combined map-side
before any shuffle. Reports that need the catalog aggregate the events first and join the
much smaller per-title result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import timeparts as tp
from ..plans.reports import top_k
from ..session import written
from .joins import join_split

PLAY = "NextSong"


def is_play() -> Column:
    return F.col("page") == F.lit(PLAY)


def _count() -> Column:
    return F.count(F.lit(1))


def _plays() -> Column:
    return F.sum(F.when(is_play(), 1).otherwise(0)).cast("long")


def _listeners() -> Column:
    return F.countDistinct("userId")


def artist_play_counts(events: DataFrame) -> DataFrame:
    """Plays and distinct listeners per reported artist name."""
    plays = events.where(is_play() & F.col("artist").isNotNull())
    return plays.groupBy("artist").agg(_count().alias("plays"), _listeners().alias("listeners"))


def hour_weekday_traffic(events: DataFrame) -> DataFrame:
    """Events per (weekday 0 = Sunday, hour) of the event second."""
    st = tp.start_time("ts")
    dated = events.where(F.col("ts").isNotNull())
    return dated.groupBy(tp.weekday(st).cast("int").alias("weekday"), tp.hour(st).cast("int").alias("hour")) \
        .agg(_count().alias("events"))


def daily_traffic(events: DataFrame) -> DataFrame:
    """Per UTC date: events, plays, distinct listeners and distinct sessions."""
    dated = events.where(F.col("ts").isNotNull()).withColumn("date", tp.event_date("ts"))
    return dated.groupBy("date").agg(_count().alias("events"), _plays().alias("plays"),
                                     _listeners().alias("listeners"),
                                     F.countDistinct("sessionId").alias("sessions"))


def weekly_active_users(events: DataFrame) -> DataFrame:
    """Distinct listeners (and distinct listeners at paid level) per ISO week."""
    st = tp.start_time("ts")
    rows = events.where(F.col("userId").isNotNull() & F.col("ts").isNotNull())
    return rows.groupBy(tp.iso_week_year(st).alias("iso_year"), tp.iso_week(st).cast("int").alias("iso_week")).agg(
        _listeners().alias("active_users"),
        F.countDistinct(F.when(F.col("level") == "paid", F.col("userId"))).alias("paid_users"))


def plays_by_level(events: DataFrame) -> DataFrame:
    """Plays, listeners and listening seconds per level (NULL is a group)."""
    plays = events.where(is_play())
    return plays.groupBy("level").agg(_count().alias("plays"), _listeners().alias("listeners"),
                                      F.sum("length").alias("listen_seconds"))


def top_listener_locations(events: DataFrame, k: int = 10) -> DataFrame:
    """The listener locations with the most plays."""
    plays = events.where(is_play() & F.col("location").isNotNull())
    counts = plays.groupBy("location").agg(_count().alias("plays"), _listeners().alias("listeners"))
    return top_k(counts, ["location"], "plays", k)


def plays_by_user_agent(events: DataFrame) -> DataFrame:
    """Plays and listeners per exact user-agent string."""
    plays = events.where(is_play() & F.col("userAgent").isNotNull())
    return plays.groupBy(F.col("userAgent").alias("user_agent")).agg(
        _count().alias("plays"), _listeners().alias("listeners"))


def page_counts(events: DataFrame) -> DataFrame:
    """Events and distinct users per (page, auth, status)."""
    return events.groupBy("page", "auth", "status").agg(_count().alias("events"), _listeners().alias("users"))


def gender_level_mix(events: DataFrame) -> DataFrame:
    """Distinct listeners and plays per (gender, level), over events with a user."""
    rows = events.where(F.col("userId").isNotNull())
    return rows.groupBy("gender", "level").agg(_listeners().alias("users"), _plays().alias("plays"))


def user_activity_summary(events: DataFrame) -> DataFrame:
    """One profile row per listener."""
    rows = events.where(F.col("userId").isNotNull()).withColumn("start_time", tp.start_time("ts"))
    return rows.groupBy(F.col("userId").alias("user_id")).agg(
        _count().alias("events"),
        _plays().alias("plays"),
        F.countDistinct("sessionId").alias("sessions"),
        F.countDistinct(F.when(is_play(), F.col("song"))).alias("songs"),
        F.sum(F.when(is_play(), F.col("length"))).alias("listen_seconds"),
        F.min("start_time").alias("first_seen"),
        F.max("start_time").alias("last_seen"))


def session_summary(events: DataFrame) -> DataFrame:
    """One row per app session (sessionId, userId), NULL user being its own group."""
    agg = events.groupBy(F.col("sessionId").alias("session_id"), F.col("userId").alias("user_id")).agg(
        _count().alias("events"), _plays().alias("plays"),
        F.countDistinct("itemInSession").alias("items"),
        F.min("ts").alias("start_ms"), F.max("ts").alias("end_ms"))
    return agg.withColumn("duration_ms", F.col("end_ms") - F.col("start_ms"))


def repeat_listens(events: DataFrame, min_plays: int = 5) -> DataFrame:
    """(listener, song) pairs played at least ``min_plays`` times."""
    plays = events.where(is_play() & F.col("userId").isNotNull() & F.col("song").isNotNull())
    counts = plays.groupBy(F.col("userId").alias("user_id"), "song").agg(_count().alias("plays"))
    return counts.where(F.col("plays") >= min_plays)


def error_rate_by_day(events: DataFrame) -> DataFrame:
    """Per UTC date: events, 404 errors and their share."""
    dated = events.where(F.col("ts").isNotNull()).withColumn("date", tp.event_date("ts"))
    agg = dated.groupBy("date").agg(_count().alias("events"),
                                    F.sum(F.when(F.col("status") == 404, 1).otherwise(0)).cast("long").alias("errors"))
    return agg.withColumn("error_rate", (F.col("errors") / F.col("events")).cast("double"))


def catalog_duplicate_records(catalog: DataFrame) -> DataFrame:
    """Catalog records occurring more than once, with their number of copies."""
    cols = catalog.columns
    counts = catalog.groupBy(*cols).agg(_count().alias("copies"))
    return counts.where(F.col("copies") >= 2)


def artist_identity_conflicts(catalog: DataFrame) -> DataFrame:
    """Artist ids with several names ('id_many_names') and names with several ids."""
    pairs = catalog.where(F.col("artist_id").isNotNull() & F.col("artist_name").isNotNull()) \
        .select("artist_id", "artist_name").distinct()
    ids = pairs.groupBy("artist_id").agg(_count().alias("variants")).where(F.col("variants") > 1) \
        .select(F.lit("id_many_names").alias("kind"), F.col("artist_id").alias("value"), "variants")
    names = pairs.groupBy("artist_name").agg(_count().alias("variants")).where(F.col("variants") > 1) \
        .select(F.lit("name_many_ids").alias("kind"), F.col("artist_name").alias("value"), "variants")
    return ids.unionByName(names)


def dedupe_events(events: DataFrame) -> DataFrame:
    """One copy of each distinct event row (all columns, NULLs equal)."""
    return events.distinct()


def song_match_rate(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per UTC date: plays, plays whose title is in the catalog, and their share."""
    plays = events.where(is_play() & F.col("ts").isNotNull())
    per_title = plays.groupBy(tp.event_date("ts").alias("date"), "song").agg(_count().alias("n"))
    titles = catalog.where(F.col("title").isNotNull()).select(F.col("title").alias("song")).distinct() \
        .withColumn("_known", F.lit(True))
    joined = per_title.join(titles, "song", "left")
    agg = joined.groupBy("date").agg(
        F.sum("n").cast("long").alias("plays"),
        F.sum(F.when(F.col("_known"), F.col("n")).otherwise(0)).cast("long").alias("matched"))
    return agg.withColumn("match_rate", (F.col("matched") / F.col("plays")).cast("double"))


def _loose(c: Column) -> Column:
    """Lowercase with outer white space removed (Unicode-aware)."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def unmatched_play_titles(events: DataFrame, catalog: DataFrame, k: int = 20) -> DataFrame:
    """Most played titles with no exact catalog match; near_match if they match loosely."""
    plays = events.where(is_play() & F.col("song").isNotNull())
    counts = plays.groupBy("song").agg(_count().alias("plays"))
    titles = catalog.where(F.col("title").isNotNull()).select(F.col("title").alias("song")).distinct()
    unmatched = counts.join(titles, "song", "left_anti")
    loose = catalog.where(F.col("title").isNotNull()).select(_loose(F.col("title")).alias("_key")).distinct() \
        .withColumn("near_match", F.lit(True))
    flagged = unmatched.withColumn("_key", _loose(F.col("song"))).join(loose, "_key", "left")
    result = flagged.select("song", "plays", F.coalesce(F.col("near_match"), F.lit(False)).alias("near_match"))
    return top_k(result, ["song"], "plays", k)


def daily_new_listeners(events: DataFrame) -> DataFrame:
    """Per UTC date: active listeners, those seen for the first time, and returning ones."""
    rows = events.where(F.col("userId").isNotNull() & F.col("ts").isNotNull())
    user_days = rows.select("userId", tp.event_date("ts").alias("date")).distinct()
    # One row per (user, active day): a user's window is bounded by the number of days.
    first = F.min("date").over(Window.partitionBy("userId"))
    flagged = user_days.withColumn("_new", F.col("date") == first)
    agg = flagged.groupBy("date").agg(_count().alias("active"),
                                      F.sum(F.when(F.col("_new"), 1).otherwise(0)).cast("long").alias("new"))
    return agg.withColumn("returning", F.col("active") - F.col("new"))


def registration_cohort_retention(events: DataFrame) -> DataFrame:
    """Active listeners per (registration month cohort, activity month), with cohort sizes."""
    rows = events.where(F.col("userId").isNotNull() & F.col("registration").isNotNull() & F.col("ts").isNotNull())
    reg_ts = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00' + (registration div 1000) * INTERVAL '1' SECOND")
    cohorts = rows.groupBy("userId").agg(F.min("registration").alias("registration")) \
        .select("userId", tp.month_start(reg_ts).alias("cohort_month"))
    months = rows.select("userId", tp.month_start(tp.start_time("ts")).alias("activity_month")).distinct()
    joined = months.join(cohorts, "userId")
    active = joined.groupBy("cohort_month", "activity_month").agg(_count().alias("active_users"))
    sizes = cohorts.groupBy("cohort_month").agg(_count().alias("cohort_size"))
    return active.join(sizes, "cohort_month").select("cohort_month", "activity_month", "active_users", "cohort_size")


def churned_users(events: DataFrame) -> DataFrame:
    """Listeners who cancelled: when, their level then, tenure and plays before cancelling."""
    users = events.where(F.col("userId").isNotNull())
    cancels = users.where((F.col("page") == "Cancellation Confirmation") & F.col("ts").isNotNull()) \
        .groupBy("userId").agg(F.min(F.struct("ts", F.col("level").isNull().alias("_unknown"), "level")).alias("_first"))
    cancels = cancels.select("userId", F.col("_first.ts").alias("cancel_ms"), F.col("_first.level").alias("level"))
    joined = join_split(users.select("userId", "ts", "page", "registration"), cancels, "userId")
    per_user = joined.groupBy("userId", "cancel_ms", "level").agg(
        F.min("registration").alias("_reg"),
        F.sum(F.when(is_play() & (F.col("ts") < F.col("cancel_ms")), 1).otherwise(0)).cast("long").alias("plays_before"))
    return per_user.select(
        F.col("userId").alias("user_id"), "cancel_ms", "level",
        ((F.col("cancel_ms") - F.col("_reg")) / F.lit(86_400_000.0)).cast("double").alias("tenure_days"),
        "plays_before")


def upgrade_funnel(events: DataFrame) -> DataFrame:
    """Per listener who opened the Upgrade page: was free then, submitted, and paid later."""
    rows = events.where(F.col("userId").isNotNull() & F.col("ts").isNotNull()).select("userId", "ts", "page", "level")
    first = rows.where(F.col("page") == "Upgrade").groupBy("userId").agg(F.min("ts").alias("first_view_ms"))
    view = F.col("first_view_ms")

    def any_row(condition: Column) -> Column:
        return F.coalesce(F.max(condition), F.lit(False))
    # The view itself is the latest row up to that time, so only rows of the same time can tell the level then.
    return join_split(rows, first, "userId").groupBy(F.col("userId").alias("user_id"), "first_view_ms").agg(
        any_row((F.col("level") == "free") & (F.col("ts") == view)).alias("was_free"),
        any_row((F.col("page") == "Submit Upgrade") & (F.col("ts") >= view)).alias("submitted"),
        any_row((F.col("level") == "paid") & (F.col("ts") > view)).alias("paid_after"))


def monthly_artist_royalties(events: DataFrame) -> DataFrame:
    """What each artist earns per month if every paying listener's fee, 1 a month, is split among the artists
    that this listener played, by plays. Redelivered events count once."""
    known = F.col("userId").isNotNull() & F.col("ts").isNotNull() & F.col("artist").isNotNull()
    plays = dedupe_events(events.where(is_play() & (F.col("level") == "paid") & known))
    month = F.trunc(tp.event_date("ts"), "month").alias("month")
    played = plays.groupBy(month, "userId", "artist").agg(F.count(F.lit(1)).alias("plays"))
    share = F.col("plays") / F.sum("plays").over(Window.partitionBy("month", "userId"))
    return played.withColumn("share", share).groupBy("month", "artist").agg(
        F.sum("plays").alias("plays"), F.count("userId").alias("listeners"), F.sum("share").alias("payout"))


def top_k_per_group(counts: DataFrame, group: str, item: str, count: str, k: int,
                    spread: int = 64) -> DataFrame:
    """The ``k`` items with the highest ``count`` in each group (ties by item ascending), with
    their rank. Ranking runs first within (group, hash bucket of item), then over the at most
    k * ``spread`` survivors of each group, so a group with very many items is ranked by many
    tasks. Exact: an item in a group's top k is in its bucket's top k."""
    order = [F.col(count).desc(), F.col(item).asc()]
    bucket = F.pmod(F.xxhash64(F.col(item)), F.lit(spread))
    first = Window.partitionBy(group, "_bucket").orderBy(*order)
    survivors = (counts.withColumn("_bucket", bucket)
                 .withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k))
    final = Window.partitionBy(group).orderBy(*order)
    ranked = survivors.withColumn("rank", F.row_number().over(final).cast("int"))
    return ranked.where(F.col("rank") <= k).drop("_bucket", "_r")


def top_artists_per_location(events: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most played reported artists in each listener location."""
    plays = events.where(is_play() & F.col("location").isNotNull() & F.col("artist").isNotNull())
    counts = plays.groupBy("location", "artist").agg(_count().alias("plays"))
    return top_k_per_group(counts, "location", "artist", "plays", k).select("location", "rank", "artist", "plays")


def listening_streaks(events: DataFrame) -> DataFrame:
    """Each listener's longest run of consecutive play days, its start and the play-day count."""
    plays = events.where(is_play() & F.col("userId").isNotNull() & F.col("ts").isNotNull())
    days = plays.select("userId", tp.event_date("ts").alias("date")).distinct()
    # Distinct play days per user: bounded by the calendar span, so a per-user window is safe.
    w = Window.partitionBy("userId").orderBy("date")
    islands = days.withColumn("_island", F.date_sub(F.col("date"), F.row_number().over(w)))
    runs = islands.groupBy("userId", "_island").agg(_count().alias("_len"), F.min("date").alias("_start"))
    best = runs.groupBy("userId").agg(
        F.max(F.struct(F.col("_len").alias("len"),
                       F.negative(F.datediff(F.col("_start"), F.lit("1970-01-01").cast("date"))).alias("neg_start"))
              ).alias("_best"),
        F.sum("_len").alias("_days"))
    return best.select(
        F.col("userId").alias("user_id"),
        F.col("_best.len").cast("int").alias("longest_streak_days"),
        F.date_add(F.lit("1970-01-01").cast("date"), F.negative(F.col("_best.neg_start")).cast("int")).alias("streak_start"),
        F.col("_days").cast("int").alias("play_days"))


def identify_played_songs(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each play with the one catalog record it most likely was: same title and artist (case and outer
    white space aside), closest in length, then smallest song and artist id.

    A popular song is looked up once for each way it was reported, not once for each play."""
    plays = events.where(is_play()).select(
        F.col("userId").alias("user_id"), F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"), "ts", "song", "artist", "length")
    reported = ["song", "artist", "length"]
    asked = plays.select(*reported).distinct().select(*reported, _loose(F.col("song")).alias("_title"), _loose(F.col("artist")).alias("_name"))
    records = catalog.select(_loose(F.col("title")).alias("_title"), _loose(F.col("artist_name")).alias("_name"),
                             "duration", "song_id", "artist_id").distinct()
    gap = F.abs(F.col("duration") - F.col("length"))
    best = asked.join(records, ["_title", "_name"]).groupBy(*reported).agg(
        F.min(F.struct(gap.isNull().alias("unknown"), gap.alias("gap"), "song_id", "artist_id")).alias("_best"))
    # Written first, so that the join can split the plays of a very popular song over tasks.
    found = written(best.select(*[F.col(c).alias(f"_{c}") for c in reported], "_best.song_id", "_best.artist_id"), "identified-songs")
    same = (F.col("song") == F.col("_song")) & (F.col("artist") == F.col("_artist")) & F.col("length").eqNullSafe(F.col("_length"))
    return plays.join(found, same, "left").select(*plays.columns, "song_id", "artist_id")


def peak_concurrent_plays(events: DataFrame) -> DataFrame:
    """Per UTC date: the most songs playing in one second, and the first such second.

    Starts and ends are summed per second first, so a day's running total has at most 86,400 rows."""
    finite = (F.col("length") >= 1) & (F.col("length") < float("inf"))
    plays = dedupe_events(events.where(is_play() & F.col("ts").isNotNull() & finite)) \
        .select(tp.epoch_seconds("ts").alias("start"), F.floor("length").cast("long").alias("seconds")) \
        .withColumn("end", F.col("start") + F.col("seconds"))
    day = F.lit(86_400)
    parts = plays.withColumn("day", F.explode(F.sequence(F.floor(F.col("start") / day), F.floor((F.col("end") - 1) / day))))
    begin, stop = F.greatest("start", F.col("day") * day), F.least("end", (F.col("day") + 1) * day)
    changes = parts.select("day", F.inline(F.array(
        F.struct(begin.alias("second"), F.lit(1).alias("change")), F.struct(stop.alias("second"), F.lit(-1).alias("change")))))
    running = F.sum("change").over(Window.partitionBy("day").orderBy("second"))
    totals = changes.groupBy("day", "second").agg(F.sum("change").alias("change")).withColumn("plays", running)
    peaks = totals.groupBy("day").agg(F.max(F.struct("plays", (-F.col("second")).alias("before"))).alias("peak"))
    time = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00' - peak.before * INTERVAL '1' SECOND")
    return peaks.select(F.date_from_unix_date(F.col("day").cast("int")).alias("date"), F.col("peak.plays").alias("peak_plays"), time.alias("peak_time"))


HOURS_PER_WEEK = 7 * 24


def unusual_traffic_hours(events: DataFrame, least_score: float = 6.0) -> DataFrame:
    """Hours whose events lie more than ``least_score`` spreads from what is usual for that hour of the week.

    Usual (expected) is the median over all weeks, the spread the median distance from it, 1 at least, so a
    few outages or rushes don't shift either. Hours without events count as 0 from the first hour to the last.
    """
    counted = events.where(F.col("ts").isNotNull()).groupBy(F.floor(F.col("ts") / F.lit(3_600_000)).alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    covered = counted.agg(F.min("hour").alias("first"), F.max("hour").alias("last")).where(F.col("first").isNotNull()) \
        .select(F.explode(F.sequence("first", "last")).alias("hour"))
    hours = covered.join(counted, "hour", "left").select("hour", F.coalesce("n", F.lit(0)).alias("events"))
    same_hour = Window.partitionBy(F.pmod("hour", F.lit(HOURS_PER_WEEK)))
    usual = hours.withColumn("expected", F.median("events").over(same_hour))
    spread = F.greatest(F.median(F.abs(F.col("events") - F.col("expected"))).over(same_hour), F.lit(1.0))
    scored = usual.withColumn("score", (F.col("events") - F.col("expected")) / spread)
    start = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00' + hour * INTERVAL '1' HOUR")
    return scored.where(F.abs("score") > least_score).select(start.alias("hour_start"), "events", "expected", "score")
