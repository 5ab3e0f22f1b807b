"""Bounded-memory estimates and reproducible samples of the event log.

* distinct counts use HyperLogLog sketches, a few kilobytes per group whatever the group's
  size, merged map-side and across partitions;
* quantiles use Spark's Greenwald-Khanna summary (``percentile_approx``), whose answers are
  values of the population with a bounded rank error;
* heavy hitters use a Misra-Gries summary per partition: at most ``capacity`` counters per
  task, each under-counting by at most (partition rows) / (capacity + 1). Summed over
  partitions the error stays below N / (capacity + 1), so one pass over the plays finds every
  title above a share of N with a known error;
* samples draw each row from a seeded hash of a stable row identity, so the same seed gives
  the same sample however the input is split into partitions.
"""

from __future__ import annotations

from typing import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import timeparts as tp
from ..functions.keys import expand_counted
from ..functions.shipping import ship_by_value
from ..session import checkpoint_root
from .activity import is_play

ship_by_value(__name__)

# HLL precision: 2^14 registers give about 0.8% relative standard error.
HLL_LG_K = 14


def approx_listeners_per_artist(events: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct listeners per reported artist (exact text)."""
    plays = events.where(is_play() & F.col("artist").isNotNull() & F.col("userId").isNotNull())
    return plays.groupBy("artist").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("userId", lg_k)).cast("double").alias("listeners_est"))


def approx_daily_distinct_users(events: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct active listeners per UTC date of the event second."""
    rows = events.where(F.col("userId").isNotNull() & F.col("ts").isNotNull())
    return rows.groupBy(tp.event_date("ts").alias("date")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("userId", lg_k)).cast("double").alias("users_est"))


# Theta sketches of 2^14 entries: about 0.8% standard error, at most 128 KB a day.
THETA_LG_K = 14


def daily_listener_sketches(events: DataFrame, lg_k: int = THETA_LG_K) -> DataFrame:
    """One small summary of the listeners active on each UTC date: date, listeners."""
    rows = events.where(F.col("userId").isNotNull() & F.col("ts").isNotNull())
    return rows.groupBy(F.to_date(tp.start_time("ts")).alias("date")).agg(F.theta_sketch_agg("userId", lg_k).alias("listeners"))


def listeners_by_date_range(daily: DataFrame, lg_k: int = THETA_LG_K) -> DataFrame:
    """For every range of the dates of ``daily`` (see ``daily_listener_sketches``) the estimated listeners
    active in it, how many of them were active before it as well (returned), and how many were active only before it
    (left). The summaries answer all of it; longer ranges add one day at a time to shorter ones."""
    by_date = Window.orderBy("date")
    earlier = by_date.rowsBetween(Window.unboundedPreceding, -1)
    # One row per date, so these windows stay small.
    dated = daily.select("date", "listeners", F.collect_list("date").over(by_date.rowsBetween(Window.unboundedPreceding, 0)).alias("starts"))
    before = daily.select(F.col("date").alias("from_date"), F.theta_union_agg("listeners", lg_k).over(earlier).alias("before"),
                          F.lag("date").over(by_date).isNull().alias("is_first"))
    growing = Window.partitionBy("from_date").orderBy("to_date").rowsBetween(Window.unboundedPreceding, 0)
    ranges = dated.select(F.explode("starts").alias("from_date"), F.col("date").alias("to_date"), "listeners") \
        .select("from_date", "to_date", F.theta_union_agg("listeners", lg_k).over(growing).alias("active"))

    def estimate(sketch: Column) -> Column:
        return F.when(F.col("is_first"), 0.0).otherwise(F.theta_sketch_estimate(sketch).cast("double"))
    return ranges.join(before, "from_date").select(
        "from_date", "to_date", F.theta_sketch_estimate("active").cast("double").alias("listeners_est"),
        estimate(F.theta_intersection("active", "before")).alias("returned_est"),
        estimate(F.theta_difference("before", "active")).alias("left_est"))


def approx_quantiles(values: DataFrame, column: str, quantiles: Sequence[float],
                     accuracy: int = 10_000) -> DataFrame:
    """(quantile, value) rows: for each q a population value whose rank is within N / accuracy
    of q * N."""
    qs = [float(q) for q in quantiles]
    found = values.where(F.col(column).isNotNull()).agg(
        F.percentile_approx(column, F.array(*[F.lit(q) for q in qs]), accuracy).alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"), F.col("_v").alias("value"))
    return found.select(F.explode(pairs).alias("_p")).select(
        F.col("_p.quantile").alias("quantile"), F.col("_p.value").alias(column))


# Heavy hitters.

SUMMARY_SCHEMA = T.StructType([
    T.StructField("item", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("is_total", T.BooleanType()),
])


def _misra_gries(batches: Iterator[pd.DataFrame], capacity: int) -> Iterator[pd.DataFrame]:
    counters = pd.Series(dtype="int64")
    total = 0
    for batch in batches:
        items = batch["item"]
        total += len(items)
        counters = counters.add(items.value_counts(), fill_value=0).astype("int64")
        if len(counters) > capacity:
            cut = counters.nlargest(capacity + 1).iloc[-1]
            counters = counters[counters > cut] - cut
    out = pd.DataFrame({"item": counters.index.astype(object), "count": counters.values.astype("int64"),
                        "is_total": False})
    yield pd.concat([out, pd.DataFrame({"item": [None], "count": [total], "is_total": [True]})],
                    ignore_index=True)


def frequent_items(items: DataFrame, column: str, min_share: float, capacity: int = 20_000) -> DataFrame:
    """Items of ``column`` (NULLs skipped) holding at least ``min_share`` of the rows, with
    estimated counts, from one pass with at most ``capacity`` counters per task.

    Estimates under-count by at most N / (capacity + 1); every item at or above ``min_share``
    of N is returned, and no item below ``min_share - 1 / (capacity + 1)`` of N.
    """
    spark = items.sparkSession
    checkpoint_root(spark)
    values = items.where(F.col(column).isNotNull()).select(F.col(column).cast("string").alias("item"))
    summaries = values.mapInPandas(lambda it: _misra_gries(it, capacity), SUMMARY_SCHEMA).checkpoint()
    total = summaries.where("is_total").agg(F.sum("count")).first()[0] or 0
    slack = total / (capacity + 1)
    merged = summaries.where(~F.col("is_total")).groupBy("item").agg(F.sum("count").alias("count"))
    return merged.where(F.col("count") >= F.lit(min_share * total - slack)) \
        .select(F.col("item").alias(column), F.col("count").alias("count"))


def approx_heavy_hitter_titles(events: DataFrame, min_share: float = 0.001, capacity: int = 20_000) -> DataFrame:
    """Titles with at least ``min_share`` of all plays and their estimated play counts."""
    plays = events.where(is_play() & F.col("song").isNotNull()).select("song")
    return frequent_items(plays, "song", min_share, capacity).withColumnRenamed("count", "plays_est")


# Sampling.

def uniform_from_hash(seed: int, *cols: Column) -> Column:
    """A value in [0, 1) determined by ``seed`` and the given columns."""
    bits = F.xxhash64(F.lit(seed), *cols)
    return (F.pmod(bits, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53)))


def _fraction_of(column: str, fractions: dict[str, float]) -> Column:
    expr = F.lit(0.0)
    for value, p in fractions.items():
        expr = F.when(F.col(column) == F.lit(value), F.lit(float(p))).otherwise(expr)
    return expr


def stratified_sample(df: DataFrame, column: str, fractions: dict[str, float], seed: int,
                      identity: Sequence[Column] | None = None) -> DataFrame:
    """Rows of ``df`` kept independently with probability ``fractions[value of column]`` (0 for
    other values). Repeated rows are separate draws.

    With ``identity`` (columns that tell every input row apart, such as the file and row
    position it was read from) each row's draw is a hash of seed and identity: no shuffle.
    Without it, identical rows are counted and copy number i of a row draws from hash(seed,
    row, i); copies of a very frequent row are numbered by many tasks (``expand_counted``).
    """
    p = _fraction_of(column, fractions)
    if identity is not None:
        return df.where(uniform_from_hash(seed, *identity) < p)
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    copies = expand_counted(counted, "_copies", "_copy")
    return copies.where(uniform_from_hash(seed, *[F.col(c) for c in cols], F.col("_copy")) < p).select(*cols)


LEVEL_FRACTIONS = {"free": 0.05, "paid": 0.01}


def sample_events_by_level(events: DataFrame, seed: int = 42, identity: Sequence[Column] | None = None,
                           fractions: dict[str, float] | None = None) -> DataFrame:
    """A reproducible sample: 5% of free-level rows and 1% of paid-level rows by default."""
    return stratified_sample(events, "level", fractions or LEVEL_FRACTIONS, seed, identity)
