"""Add a column that Python computes from whole texts, a slice of rows at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from ..functions.shipping import ship_by_value

ship_by_value(__name__)

_ROWS = 256


def free_names(df: DataFrame, *names: str) -> list[str]:
    """``names``, each with underscores added until ``df`` has no such column."""
    held, found = {c.lower() for c in df.columns}, []
    for name in names:
        while name.lower() in held:
            name += "_"
        held.add(name.lower())
        found.append(name)
    return found


def with_text_column(docs: DataFrame, text_column: str, name: str, kind: T.DataType,
                     compute: Callable[[list[bytes]], list]) -> DataFrame:
    """``docs`` with column ``name`` holding ``compute`` of the texts' UTF-8 bytes (null: none).
    An existing column of that name is replaced; all others pass through."""
    others = docs.select(*[c for c in docs.columns if c != name])
    given = others if text_column != name else docs.select(*others.columns, text_column)
    text, width, arrow_kind = given.columns.index(text_column), len(others.columns), to_arrow_type(kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                part = batch.slice(at, _ROWS)
                texts = [t or b"" for t in part.column(text).cast(pa.binary()).to_pylist()]
                kept = part.columns[:width]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(compute(texts), arrow_kind)], [*part.schema.names[:len(kept)], name])
    return given.mapInArrow(run, T.StructType([*others.schema.fields, T.StructField(name, kind)]))
