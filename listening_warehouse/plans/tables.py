"""Append-only Parquet tables with a commit log.

A warehouse is a root folder on shared storage. Every write puts its rows into a new segment
folder (``<root>/<table>/seg-<id>``) and becomes visible only when a commit record naming that
segment is added to the commit log (``<root>/_commits``). A table is the union of its segments
committed since its last ``replace`` record.

Why this shape:

* a write that dies midway leaves an uncommitted segment that no reader sees, so a restarted
  step simply writes again; nothing has to be deleted or repaired;
* several records committed together land in one log file, so "append rows and remember that
  this input was loaded" is one atomic step (exactly-once loads and resumable builds);
* no file written by an earlier run is ever removed or overwritten. Superseded segments stay
  until an operator prunes them.

The log holds one small row per commit and is read on the driver to resolve segments; the
table data itself is only ever read and written by executors. One writer per warehouse is
assumed.
"""

from __future__ import annotations

import datetime
import threading
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..sources.tables import read_parquet_or_empty

COMMIT_LOG = "_commits"
COMMIT_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("action", T.StringType()),      # 'append' | 'replace' | 'mark'
    T.StructField("segment", T.StringType()),     # folder under the table; NULL for empty
    T.StructField("run_id", T.StringType()),
    T.StructField("step", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
])


@dataclass(frozen=True)
class Pending:
    """A written but not yet committed segment."""
    table_name: str
    action: str
    segment: str | None
    step: str | None = None


class Warehouse:
    """Tables under ``root`` with declared schemas and a commit log."""

    def __init__(self, spark: SparkSession, root: str, extra_schemas: dict | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = dict(schemas.ALL_TABLES)
        self.schemas.update(extra_schemas or {})
        self._records: list[dict] | None = None
        self._lock = threading.RLock()

    # Paths and the log.

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _log_path(self) -> str:
        return f"{self.root}/{COMMIT_LOG}"

    def commits(self) -> DataFrame:
        """The commit log as a DataFrame."""
        return read_parquet_or_empty(self.spark, self._log_path(), COMMIT_SCHEMA)

    def _log(self) -> list[dict]:
        """Commit records, oldest first. Read once per Warehouse object, then kept up to date
        by ``commit`` (one writer per warehouse; its threads commit one at a time)."""
        with self._lock:
            if self._records is None:
                self._records = [r.asDict() for r in self.commits().orderBy("seq").collect()]
            return list(self._records)

    def commit(self, pending: list[Pending], run_id: str | None = None) -> None:
        """Make ``pending`` segments visible, all in one log file."""
        if not pending:
            return
        with self._lock:
            self._commit(pending, run_id)

    def _commit(self, pending: list[Pending], run_id: str | None) -> None:
        log = self._log()
        seq = log[-1]["seq"] if log else -1
        now = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
        rows = []
        for p in pending:
            seq += 1
            rows.append({"seq": seq, "table_name": p.table_name, "action": p.action, "segment": p.segment,
                         "run_id": run_id, "step": p.step, "committed_at": now})
        df = self.spark.createDataFrame([tuple(r[f.name] for f in COMMIT_SCHEMA.fields) for r in rows],
                                        COMMIT_SCHEMA)
        df.coalesce(1).write.mode("append").parquet(self._log_path())
        self._records.extend(rows)

    # Segments.

    def _conform(self, name: str, df: DataFrame) -> DataFrame:
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schemas[name].fields])

    def write_segment(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` (conformed to the table schema) to a fresh segment; returns its name.
        Tables listed in ``schemas.PARTITION_COLUMNS`` are always split by their columns."""
        segment = f"seg-{uuid.uuid4().hex}"
        partition_by = partition_by or schemas.PARTITION_COLUMNS.get(name)
        # Segments last and are moved between machines, so they are packed more tightly than by default.
        writer = self._conform(name, df).write.mode("errorifexists").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.path(name)}/{segment}")
        return segment

    def segments(self, name: str) -> list[str]:
        """Committed segments of ``name`` since its last replace, oldest first."""
        live: list[str] = []
        for row in (r for r in self._log() if r["table_name"] == name):
            if row["action"] == "replace":
                live = []
            if row["action"] in ("append", "replace") and row["segment"]:
                live.append(row["segment"])
        return live

    def exists(self, name: str) -> bool:
        return any(r["table_name"] == name for r in self._log())

    # Table operations.

    def create_empty(self, name: str, run_id: str | None = None) -> None:
        self.commit([Pending(name, "replace", None)], run_id)

    def reset(self, names=None, run_id: str | None = None) -> None:
        """Drop and recreate the given tables (default: the seven warehouse tables) empty."""
        self.commit([Pending(n, "replace", None) for n in (names or schemas.WAREHOUSE_TABLES)], run_id)

    def read(self, name: str) -> DataFrame:
        schema = self.schemas[name]
        paths = [f"{self.path(name)}/{s}" for s in self.segments(name)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        if name in schemas.PARTITION_COLUMNS:
            # Each partitioned segment is its own partition root.
            parts = [self.spark.read.schema(schema).parquet(p) for p in paths]
            return reduce(DataFrame.unionByName, parts)
        return self.spark.read.schema(schema).parquet(*paths)

    def append(self, name: str, df: DataFrame, run_id: str | None = None, step: str | None = None,
               partition_by: list[str] | None = None) -> None:
        """INSERT INTO: add rows by column name; rows already there are not checked."""
        self.commit([Pending(name, "append", self.write_segment(name, df, partition_by), step)], run_id)

    def overwrite(self, name: str, df: DataFrame, run_id: str | None = None, step: str | None = None) -> None:
        """Replace the table's rows by ``df`` (earlier segments stay on storage, unread)."""
        self.commit([Pending(name, "replace", self.write_segment(name, df), step)], run_id)

    def compact(self, name: str, files: int | None = None) -> None:
        """Rewrite the table's live segments as one segment and make it the whole table (a
        replace commit), so reads open one folder instead of many. The old segments stay on
        storage, no longer read. ``files`` caps the number of files written."""
        rows = self.read(name)
        if files:
            rows = rows.coalesce(files)
        self.commit([Pending(name, "replace", self.write_segment(name, rows))])

    def steps_done(self, run_id: str) -> set[str]:
        """Steps recorded by commits of ``run_id``."""
        return {r["step"] for r in self._log() if r["run_id"] == run_id and r["step"] is not None}

    def register(self, names=None) -> None:
        """Make the given tables (default: the seven warehouse tables) readable by name in this session.
        The names show what is committed now; register again after later writes."""
        for name in names or schemas.WAREHOUSE_TABLES:
            self.read(name).createOrReplaceTempView(name)

    def row_counts(self, names=None) -> DataFrame:
        from . import reports
        return reports.row_counts({n: self.read(n) for n in (names or schemas.WAREHOUSE_TABLES)})
