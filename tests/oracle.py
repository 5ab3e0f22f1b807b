"""Run reference SQL with DuckDB over the input tables and compare with Spark results."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalize(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def assert_same_rows(spark_rows, oracle_rows, ordered: bool = False):
    a, b = normalize(spark_rows), normalize(oracle_rows)
    if ordered:
        assert a == b, f"\nspark:  {a[:10]}\noracle: {b[:10]}"
    else:
        ca, cb = Counter(a), Counter(b)
        missing, extra = cb - ca, ca - cb
        assert not missing and not extra, (
            f"rows differ: {sum(missing.values())} missing, {sum(extra.values())} extra\n"
            f"missing: {list(missing)[:5]}\nextra: {list(extra)[:5]}")
