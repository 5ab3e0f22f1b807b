"""Hand-worked rows for reports on listeners and log files. All events are made up for the test."""

import datetime as dt

from listening_warehouse import schemas
from listening_warehouse.operators import activity

DAY = 86_400_000


def events(spark, *rows):
    names = schemas.STAGING_EVENTS.fieldNames()
    return spark.createDataFrame([tuple(row.get(n) for n in names) for row in rows], schemas.STAGING_EVENTS)


def play(**values):
    return {"page": "NextSong", **values}


def found(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_upgrade_funnel_at_the_moment_of_the_first_view(spark):
    log = events(
        spark,
        # A free and a paid row at the view's time: free counts. Paid at that time is not paid later.
        dict(userId=1, ts=5, page="Upgrade", level="paid"), dict(userId=1, ts=5, page="Home", level="free"),
        dict(userId=1, ts=5, page="Submit Upgrade", level="paid"), dict(userId=1, ts=9, page="Upgrade", level="free"),
        # Free and submitting before the view does not count.
        dict(userId=2, ts=9, page="Submit Upgrade", level="free"), dict(userId=2, ts=10, page="Upgrade", level="paid"),
        dict(userId=2, ts=11, page="Home", level="paid"),
        # Unknown levels are neither.
        dict(userId=3, ts=1, page="Upgrade"),
        dict(userId=4, ts=1, page="Home", level="free"), dict(ts=1, page="Upgrade"), dict(userId=5, page="Upgrade"))
    assert found(activity.upgrade_funnel(log)) == [
        (1, 5, True, True, False), (2, 10, False, False, True), (3, 1, False, False, False)]


def test_churned_users_at_their_first_cancellation(spark):
    cancel = dict(userId=1, ts=2 * DAY, page="Cancellation Confirmation")
    heard = play(userId=1, ts=DAY, registration=DAY // 2)
    log = events(
        spark, cancel, dict(cancel, level="paid"), dict(cancel, level="free"), dict(cancel, ts=3 * DAY, level="a"),
        heard, heard, play(userId=1, ts=2 * DAY, registration=DAY), play(userId=1),
        dict(userId=2, ts=7, page="Cancellation Confirmation"), dict(userId=3, page="Cancellation Confirmation"))
    assert found(activity.churned_users(log)) == [(1, 2 * DAY, "free", 1.5, 2), (2, 7, None, None, 0)]


def test_longest_streak_is_the_earliest_of_equal_ones(spark):
    log = events(spark, *[play(userId=1, ts=d * DAY + 5) for d in (7, 0, 1, 1, 3, 4)], dict(userId=1, ts=2 * DAY, page="Home"),
                 play(userId=2, ts=-1), play(userId=2), play(ts=1))
    assert found(activity.listening_streaks(log)) == [
        (1, 2, dt.date(1970, 1, 1), 5), (2, 1, dt.date(1970, 1, 1), 1)]


def test_top_artists_per_location_rank_ties_by_code_point(spark):
    log = events(spark, *[play(location="Oslo", artist=a) for a in ("z", "z", "a", "B", "A", "é")],
                 play(location="oslo", artist="a"), play(artist="a"), play(location="Oslo"))
    assert found(activity.top_artists_per_location(log)) == [
        ("Oslo", 1, "z", 2), ("Oslo", 2, "A", 1), ("Oslo", 3, "B", 1), ("oslo", 1, "a", 1)]


def test_session_summary_keeps_logged_out_rows_apart(spark):
    log = events(spark, play(sessionId=1, userId=1, itemInSession=0, ts=10), play(sessionId=1, userId=1, itemInSession=0, ts=10),
                 dict(sessionId=1, userId=1, itemInSession=1, ts=25, page="Home"), dict(sessionId=1, page="Login"))
    assert found(activity.session_summary(log)) == [
        (1, 1, 3, 2, 1 + 1, 10, 25, 15), (1, None, 1, 0, 0, None, None, None)]


def test_repeat_listens_count_repeated_rows_of_the_exact_title(spark):
    log = events(spark, *[play(userId=1, song="Alpha", ts=1)] * 5, *[play(userId=1, song="alpha")] * 4, *[play(song="Alpha")] * 5)
    assert found(activity.repeat_listens(log)) == [(1, "Alpha", 5)]
