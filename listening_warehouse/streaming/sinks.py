"""Exactly-once sinks for streaming results, and readers of their final state.

* ``append_files`` - Spark's file sink: each micro-batch's files are recorded in the sink's
  own metadata log together with the checkpointed offsets, so after any stop and restart
  every input row is written exactly once, and readers of the folder see committed files only.
* ``changelog``    - for update-mode results (running counts, windows, sessions): each
  micro-batch's changed rows are committed under its batch id, at most once. The current
  result is the latest row of every key (``read_changelog``), so a reader never needs the
  state store.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


# For state that grows with the rows. All stores of an executor share one bounded cache, and none looks a key
# up again to count its keys.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _start_with(writer: DataStreamWriter, spark: SparkSession, conf: dict[str, str]) -> StreamingQuery:
    """Start a query with the settings of ``conf`` that the session leaves open. The query keeps them, the session doesn't."""
    unset = [key for key in conf if spark.conf.get(key, None) is None]
    try:
        for key in unset:
            spark.conf.set(key, conf[key])
        return writer.start()
    finally:
        for key in unset:
            spark.conf.unset(key)


def append_files(df: DataFrame, path: str, checkpoint: str, partition_by: Sequence[str] = (),
                 available_now: bool = True, state_on_disk: bool = False) -> StreamingQuery:
    """Start an append-mode file sink; with ``available_now`` it stops when input runs out. With ``state_on_disk``
    the query's state need not fit on the executors' heaps."""
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return _start_with(writer, df.sparkSession, STATE_ON_DISK if state_on_disk else {})


CHANGES = "changes"
STREAM_RUN = "stream"


def _changelog_tables(spark: SparkSession, path: str, schema: T.StructType):
    from ..plans.tables import Warehouse
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    return Warehouse(spark, path, extra_schemas={CHANGES: full})


def changelog(df: DataFrame, path: str, checkpoint: str, output_mode: str = "update",
              available_now: bool = True) -> StreamingQuery:
    """Start an update-mode query writing each micro-batch's changed rows under its batch id.

    Each batch's rows go to a new segment committed together with the batch id (see
    ``plans.tables``): a batch replayed after a failure is skipped if it was committed, and a
    partial attempt is never part of the log, so nothing has to be overwritten or deleted."""
    from ..plans.tables import Pending
    tables = _changelog_tables(df.sparkSession, path, df.schema)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        step = f"batch-{batch_id}"
        if step in tables.steps_done(STREAM_RUN):
            return
        segment = tables.write_segment(CHANGES, batch.withColumn("batch_id", F.lit(batch_id).cast("long")))
        tables.commit([Pending(CHANGES, "append", segment, step)], STREAM_RUN)

    writer = (df.writeStream.outputMode(output_mode).foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _latest(log: DataFrame, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    values = [f.name for f in schema.fields if f.name not in keys] + ["batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def read_changelog(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """The latest row of every key."""
    return _latest(_changelog_tables(spark, path, schema).read(CHANGES), schema, keys).drop("batch_id")


def compact_changelog(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str]) -> None:
    """Replace the changelog by its current rows, each keeping the batch id it came from, so
    batches committed later still win. Run it between stream runs; superseded segments stay on
    storage, no longer read."""
    from ..plans.tables import Pending
    tables = _changelog_tables(spark, path, schema)
    current = _latest(tables.read(CHANGES), schema, keys)
    tables.commit([Pending(CHANGES, "replace", tables.write_segment(CHANGES, current))])
