"""Folders of JSON files, one record per line, as the raw-record loaders take them.

Files may lie in any number of nested folders. Records keep the path of their file, so that an error
can name it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _records(spark: SparkSession, folder: str, name: str) -> DataFrame:
    lines = spark.read.option("recursiveFileLookup", "true").text(folder)
    return lines.select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias(name))


def event_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Event log lines; their numbers are unknown, since a file may be read in parts."""
    return _records(spark, folder, "line").withColumn("line_no", F.lit(None).cast("int"))


def song_records(spark: SparkSession, folder: str) -> DataFrame:
    return _records(spark, folder, "body")


def path_mapping(spark: SparkSession, path: str) -> DataFrame:
    """(position, path) from a mapping file: one object whose ``jsonpaths`` lists, in column order, the
    JSON path that fills each column."""
    text = spark.read.text(path, wholetext=True)
    listed = F.from_json("value", "jsonpaths array<string>")["jsonpaths"]
    return text.select(F.posexplode(listed).alias("position", "path")).withColumn("position", F.col("position") + 1)
