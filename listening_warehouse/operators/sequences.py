"""Ordered per-key operators that stay balanced when one key holds a large share of rows.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one task; one
listener producing a third of all events would then be sorted by a single task. These
operators cut each key's sequence into buckets of a column that grows with the order (an hour
of event time, say), work inside (key, bucket) windows, and patch bucket edges from a
per-(key, bucket) summary. The summary has one row per bucket, so windows over it stay small
even for the hottest key.

* ``with_neighbor``  - value of the previous (or next) row in order within the key;
* ``running_count``  - running count of flagged rows within the key, in order.

Keys must be non-NULL; the order (plus ``carry`` columns) should be total for results that do
not depend on input order. ``bucket`` is a column expression, or the name of a column of the
input; a named bucket is kept in the output, so consecutive operators share one (key, bucket)
partitioning instead of shuffling again.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000


def time_bucket(ts_col: str = "ts", width_ms: int = HOUR_MS) -> Column:
    """Bucket of epoch-millisecond time; grows with ``ts``."""
    return F.floor(F.col(ts_col) / F.lit(width_ms)).cast("long")


def _with_bucket(df: DataFrame, bucket: Column | str) -> tuple[DataFrame, str]:
    if isinstance(bucket, str):
        return df, bucket
    return df.withColumn("_seq_bucket", bucket), "_seq_bucket"


def with_neighbor(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column | str,
                  carry: Sequence[str], direction: str = "previous", prefix: str | None = None) -> DataFrame:
    """``df`` plus ``<prefix><c>`` for each ``c`` in ``carry``: the value of the previous row
    (``direction='previous'``) or next row (``'next'``) by ``order`` within ``keys``; NULL at
    the sequence edge. ``bucket`` must not decrease along ``order``."""
    if direction not in ("previous", "next"):
        raise ValueError("direction is 'previous' or 'next'")
    prefix = prefix if prefix is not None else ("prev_" if direction == "previous" else "next_")
    keys, order, carry = list(keys), list(order), list(carry)
    based, b = _with_bucket(df, bucket)
    inside = Window.partitionBy(*keys, b).orderBy(*order)
    shift = F.lag if direction == "previous" else F.lead
    edge = F.row_number().over(inside) == 1 if direction == "previous" else \
        F.row_number().over(Window.partitionBy(*keys, b).orderBy(*[F.col(c).desc() for c in order])) == 1
    rows = based.select("*", *[shift(c).over(inside).alias(f"_in_{c}") for c in carry], edge.alias("_edge"))
    # Last (or first) row of each bucket, then the neighbouring bucket's one: a window over
    # one row per (key, bucket).
    pick = F.max if direction == "previous" else F.min
    fields = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)] + \
        [F.col(c).alias(f"_c{i}") for i, c in enumerate(carry)]
    ends = based.groupBy(*keys, b).agg(pick(F.struct(*fields)).alias("_end"))
    across = Window.partitionBy(*keys).orderBy(b)
    ends = ends.select(*keys, b, shift("_end").over(across).alias("_other"))
    joined = rows.join(ends, [*keys, b], "left")
    out = [F.when(F.col("_edge"), F.col(f"_other._c{i}")).otherwise(F.col(f"_in_{c}")).alias(f"{prefix}{c}")
           for i, c in enumerate(carry)]
    return joined.select(*df.columns, *out)


def running_count(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column | str,
                  flag: str, name: str) -> DataFrame:
    """``df`` plus ``name``: the number of rows with ``flag`` true up to and including this
    row, by ``order`` within ``keys``. ``bucket`` must not decrease along ``order``."""
    keys, order = list(keys), list(order)
    based, b = _with_bucket(df, bucket)
    based = based.withColumn("_f", F.when(F.col(flag), 1).otherwise(0))
    inside = Window.partitionBy(*keys, b).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = based.withColumn("_within", F.sum("_f").over(inside))
    totals = based.groupBy(*keys, b).agg(F.sum("_f").alias("_n"))
    before = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, b, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    joined = rows.join(offsets, [*keys, b], "left")
    return joined.select(*df.columns, (F.col("_offset") + F.col("_within")).cast("long").alias(name))
