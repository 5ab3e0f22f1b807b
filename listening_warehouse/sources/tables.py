"""Readers for the input tables, one Parquet dataset per table under a data folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .. import schemas

_DECLARED = {
    "listen_events": schemas.STAGING_EVENTS,
    "song_catalog": schemas.STAGING_SONGS,
    "event_log_lines": schemas.EVENT_LOG_LINES,
    "song_files": schemas.SONG_FILES,
    "event_json_paths": schemas.EVENT_JSON_PATHS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name``; known tables are read with their declared column order."""
    df = spark.read.parquet(table_path(data_dir, name))
    declared = _DECLARED.get(name)
    if declared is not None:
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in declared.fields])
    return df


def listen_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "listen_events")


def song_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "song_catalog")


def read_parquet_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Parquet at ``path`` read with ``schema``, or an empty frame if nothing is there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise
