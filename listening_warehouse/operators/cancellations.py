"""What precedes a cancellation, and how long listeners stay until then."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.shipping import ship_by_value
from ..functions.timeparts import MS_PER_DAY
from ..session import written

ship_by_value(__name__)

CANCELLED = "Cancellation Confirmation"
LONGEST_PATH = 4
_NO_STEP = ("Cancel", CANCELLED, None)


def time_until_cancellation(events: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of how long listeners stay, per level at their first event.

    One row per level and day since registration on which someone cancelled: listeners at risk, those who
    cancelled, and the share that stays beyond the day. Listeners are at risk from their first event on, as
    nothing is known of those who left before the log began, and until they cancel or their last event.
    """
    known = events.where(F.col("userId").isNotNull() & F.col("ts").isNotNull())
    listeners = known.groupBy("userId").agg(
        F.min("registration").alias("registered"), F.min(F.struct("ts", "level")).alias("first"), F.max("ts").alias("last"),
        F.min(F.when(F.col("page") == CANCELLED, F.col("ts"))).alias("cancelled")).where(F.col("registered") <= F.col("first.ts"))

    def day(moment: str) -> str:
        return f"({moment} - registered) div {MS_PER_DAY}"
    stays = listeners.selectExpr("first.level AS level", f"{day('first.ts')} AS start", f"{day('coalesce(cancelled, last)')} AS stop",
                                 "int(cancelled IS NOT NULL) AS cancelled")
    # Who comes and goes, by day: as many rows as the calendar has days.
    changes = stays.selectExpr("level", "stack(3, start, 1L, 0, stop, 0L, cancelled, stop + 1, -1L, 0) AS (day, change, cancelled)") \
        .groupBy("level", "day").agg(F.sum("change").alias("change"), F.sum("cancelled").alias("cancelled"))
    so_far = Window.partitionBy("level").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    risks = changes.withColumn("at_risk", F.sum("change").over(so_far)).where("cancelled > 0")
    return risks.select("level", "day", "at_risk", "cancelled", F.product(1 - F.col("cancelled") / F.col("at_risk")).over(so_far).alias("survival"))


def _count_paths(known: frozenset[tuple[str, ...]] | None):
    """Rows (path, n): how many sessions contain each path of up to ``LONGEST_PATH`` pages, or only those
    of ``known``; the empty path counts the sessions.

    Sessions come whole and in order. A page adds itself to the paths found since it was last seen, so a
    session's length costs little, and only its distinct paths are held."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[tuple[str, ...]] = Counter()
        session, page, found, held, seen = None, None, [], set(), {}
        for batch in batches:
            for *key, shown in zip(*(batch.column(c).to_pylist() for c in ("userId", "sessionId", "page"))):
                if key != session:
                    counts.update(found)
                    session, page, found, held, seen = key, None, [()], set(), {}
                if shown in _NO_STEP or shown == page:
                    continue
                page = shown
                last, seen[page] = seen.get(page, 0), len(found)
                for path in found[last:seen[page]]:
                    longer = (*path, page)
                    if len(path) < LONGEST_PATH and longer not in held and (known is None or longer in known):
                        held.add(longer)
                        found.append(longer)
        counts.update(found)
        if counts:
            yield pa.RecordBatch.from_pydict({"path": pa.array([list(p) for p in counts], pa.list_(pa.string())),
                                              "n": pa.array(list(counts.values()), pa.int64())})
    return run


def page_paths_before_cancelling(events: DataFrame, percent: int = 10) -> DataFrame:
    """Sequences of two to four pages that at least ``percent`` of the sessions ending in a cancellation contain,
    in this order but not always side by side, and how common they are in all other sessions.

    A session ends with its first confirmation; the pages of cancelling itself don't count, and a page shown several
    times running counts once. Frequent paths are found in cancelled sessions first. As every beginning of a
    frequent path is frequent too, other sessions are searched for those alone. There are only as many as the
    app's few pages combine to, so tasks get the whole list.
    """
    session, order = ["userId", "sessionId"], ["ts", "itemInSession", "page"]
    rows = events.where(F.col("userId").isNotNull() & F.col("ts").isNotNull()).select(*session, *order)
    ends = written(rows.where(F.col("page") == CANCELLED).groupBy(*session).agg(F.min(F.struct(*order)).alias("end")), "cancelled-sessions")

    def counted(part: DataFrame, known: frozenset[tuple[str, ...]] | None) -> DataFrame:
        in_order = part.select(*session, *order).repartition(*session).sortWithinPartitions(*session, *order)
        found = in_order.mapInArrow(_count_paths(known), "path array<string>, n long")
        return written(found.groupBy("path").agg(F.sum("n").alias("n")), "paths")

    def sessions(counts: DataFrame) -> int:
        return counts.where(F.size("path") == 0).agg(F.sum("n")).first()[0] or 0
    cancelled = counted(rows.join(ends, session).where(F.struct(*order) <= F.col("end")), None)
    ended = sessions(cancelled)
    frequent = cancelled.where(100 * F.col("n") >= percent * ended)
    others = counted(rows.join(ends, session, "left_anti"), frozenset(tuple(r["path"]) for r in frequent.select("path").collect()))
    other = sessions(others)
    share = (F.coalesce(F.col("other"), F.lit(0)) / F.lit(other)) if other else F.lit(None).cast("double")
    return frequent.where(F.size("path") >= 2).join(others.withColumnRenamed("n", "other"), "path", "left").select(
        F.array_join("path", " > ").alias("path"), F.col("n").alias("cancelled_sessions"),
        (F.col("n") / F.lit(ended or 1)).alias("cancelled_share"), share.alias("other_share"))
