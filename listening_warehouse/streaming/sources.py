"""Streaming readers over folders where input files land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .. import schemas


def parquet_stream(spark: SparkSession, path: str, schema: T.StructType,
                   max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files landing under ``path`` (a folder or a file), each file once.

    The declared schema is required: a stream never infers one. Rows are read with their
    declared column types, whatever the files hold. A micro-batch takes files up to
    ``max_bytes_per_trigger`` together, and one at least: each batch costs seconds however
    little it holds, so many small files share one.
    """
    # Files may land in nested folders (one per day or per upload); read them all.
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(_file_or_folder(path))


def _file_or_folder(path: str) -> str:
    """A glob matching ``path`` whether it is one file or a folder of files (the stream
    source itself only takes folders)."""
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/{{{name}}}" if name and not any(ch in name for ch in "{}[]*?,") else path


def listen_event_stream(spark: SparkSession, path: str, max_bytes_per_trigger: int | None = None) -> DataFrame:
    return parquet_stream(spark, path, schemas.STAGING_EVENTS, max_bytes_per_trigger)


def event_log_line_stream(spark: SparkSession, path: str, max_bytes_per_trigger: int | None = None) -> DataFrame:
    return parquet_stream(spark, path, schemas.EVENT_LOG_LINES, max_bytes_per_trigger)
