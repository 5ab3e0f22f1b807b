"""What tables and raw records hold, before anything is built on them."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.shipping import ship_by_value
from ..sources.json_records import is_blank

ship_by_value(__name__)

_COUNTS = ("row_count", "nulls", "blanks", "distinct_values", "top_value_rows")


def profile_columns(table: DataFrame, name: str) -> DataFrame:
    """Per column of ``table``: its rows, NULLs, blank texts, distinct values and the rows of its most
    frequent value.

    All columns are counted in one pass. Equal values are added up before they are shuffled, so a value that
    most rows hold is no burden. An empty table has a row of zeros per column."""
    cells = []
    for field in table.schema.fields:
        # Adding 0.0 makes -0.0 equal to 0.0.
        value = F.col(field.name) + F.lit(0.0) if isinstance(field.dataType, T.DoubleType) else F.col(field.name)
        cells.append(F.struct(F.lit(field.name).alias("column_name"), value.cast("string").alias("value"),
                              F.lit(isinstance(field.dataType, T.StringType)).alias("is_text")))
    values = table.select(F.inline(F.array(*cells))).groupBy("column_name", "value", "is_text").agg(F.count(F.lit(1)).alias("n"))
    n, known = F.col("n"), F.col("value").isNotNull()
    counted = values.groupBy("column_name").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(~known, n)).alias("nulls"), F.sum(F.when(F.col("is_text") & is_blank(F.col("value")), n)).alias("blanks"),
        F.count("value").alias("distinct_values"), F.max(F.when(known, n)).alias("top_value_rows"))
    columns = table.sparkSession.createDataFrame([(c,) for c in table.columns], "column_name string")
    return columns.join(counted, "column_name", "left").select(
        F.lit(name).alias("table_name"), "column_name", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in _COUNTS])


def _kind(value: object) -> str:
    if value is None:
        return "null"
    # Objects are read as tuples of pairs, which keeps keys that occur twice.
    return {bool: "boolean", str: "string", tuple: "object", list: "array"}.get(type(value), "number")


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is no JSON")


def _count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[tuple[str, str]] = Counter()
    for batch in batches:
        for text in batch.column("text").to_pylist():
            try:
                record = json.loads(text or "", object_pairs_hook=tuple, parse_constant=_refuse)
            except (ValueError, RecursionError):
                continue
            if isinstance(record, tuple):
                counts.update({(key, _kind(value)) for key, value in record})
    if counts:
        keys, kinds = zip(*counts)
        yield pa.RecordBatch.from_pydict({"key": pa.array(keys), "value_type": pa.array(kinds), "records": pa.array(list(counts.values()), pa.int64())})


def json_key_report(records: DataFrame, text_column: str, source: str, loaded: list[str]) -> DataFrame:
    """Per top-level key of the JSON objects in ``text_column`` and kind of value: how many records have it, and
    whether it is among the keys that are ``loaded``. Texts that aren't exactly one JSON object are left out.

    A key that occurs twice in a record counts once for each kind of value. Only Python's reader keeps both,
    so tasks count there and send a row per key."""
    found = records.select(F.col(text_column).alias("text")).mapInArrow(_count_keys, "key string, value_type string, records long")
    return found.groupBy("key", "value_type").agg(F.sum("records").alias("records")).select(
        F.lit(source).alias("source"), "key", "value_type", "records", F.col("key").isin(loaded).alias("loaded"))
