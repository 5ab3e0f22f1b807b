"""Remove long passages that occur more than once in a corpus, by suffix arrays over shards.

A stretch of ``length`` bytes is repeated if the same bytes also start anywhere else. To bring equal
stretches together, each is filed under its anchor: the k-gram in it with the smallest hash.
Neighbouring stretches share an anchor, so a text is a list of runs of stretches.

* Runs with equal bytes are repeated as a whole; they are counted, not compared.
* Runs that share an anchor but not all bytes go, once each, to a shard, where a suffix array by
  induced sorting and its common prefixes tell which of their stretches are repeated.

An anchor with very many different runs is cut into blocks, and every two blocks meet in a shard, so
no task holds an unbounded group. Everything is judged on the input, not on what is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.shipping import ship_by_value
from ..session import written
from .suffix_array import repeated_starts
from .text_columns import free_names, with_text_column
from .word_hashes import byte_sums, mix

ship_by_value(__name__)

# Bytes looked at in one pass; a longer text is read in overlapping passes.
_PASS = 1 << 19
_RUNS = T.ArrayType(T.StructType([T.StructField("anchor", T.LongType()), T.StructField("content", T.LongType()),
                                  T.StructField("start", T.LongType()), T.StructField("size", T.IntegerType())]))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours, from running minima of blocks."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n - width + 1], ahead[width - 1:n])


def runs_of(text: bytes, length: int, gram: int) -> list[dict]:
    """Runs of neighbouring stretches with one anchor: ``size`` stretches from byte ``start``."""
    found = []
    for begin in range(0, max(len(text) - length + 1, 0), _PASS):
        data = np.frombuffer(text, np.uint8, min(_PASS + length - 1, len(text) - begin), begin)
        sums, back = byte_sums(data)
        hashes = mix((sums[gram:] - sums[:-gram]) * back[:len(data) - gram + 1])
        place = np.arange(len(hashes), dtype=np.uint64)
        least = _sliding_minimum((hashes & ~np.uint64((1 << 20) - 1)) | place, length - gram + 1)
        anchor = (least & np.uint64((1 << 20) - 1)).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1])))
        size = np.diff(np.append(first, len(anchor)))
        content = mix((sums[first + size + length - 1] - sums[first]) * back[first] + size.astype(np.uint64))
        for a, c, s, n in zip(hashes[anchor[first]].view(np.int64).tolist(), content.view(np.int64).tolist(), first.tolist(), size.tolist()):
            found.append({"anchor": a, "content": c, "start": begin + s, "size": n})
    return found


def _merge(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    first = np.concatenate(([True], starts[1:] > reach[:-1]))
    return starts[first], reach[np.append(np.flatnonzero(first)[1:] - 1, len(reach) - 1)]


def _compare(length: int):
    """The repeated parts of the runs of one shard, as spans within each run."""
    def run(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.drop_duplicates(["anchor", "content"])
        texts = shard["bytes"].tolist()
        begins = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)))
        # No text holds the byte 255, so no stretch crosses a border.
        joined = np.frombuffer(b"\xff".join(texts) + b"\xff", np.uint8)
        starts = np.flatnonzero(repeated_starts(joined, length))
        owner = np.searchsorted(begins, starts, side="right") - 1
        inside = starts + length < begins[owner + 1]
        starts, owner = starts[inside], owner[inside]
        out = []
        if len(starts):
            a, b = _merge(starts, starts + length)
            # Spans of neighbouring runs stay apart because of the border between them.
            owner = np.searchsorted(begins, a, side="right") - 1
            out = [shard["anchor"].to_numpy()[owner], shard["content"].to_numpy()[owner], a - begins[owner], b - begins[owner]]
        else:
            out = [np.zeros(0, np.int64)] * 4
        return pd.DataFrame(dict(zip(("anchor", "content", "a", "b"), out)))
    return run


def _kept(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Merge the removed spans of each text; list what lies between them."""
    for batch in batches:
        rows = []
        for spans, n in zip(batch["spans"], batch["n_bytes"]):
            pairs = np.array([(s["a"], s["b"]) for s in spans], np.int64)
            a, b = _merge(pairs[:, 0], pairs[:, 1])
            keep = [{"a": int(x), "b": int(y)} for x, y in zip(np.append(0, b), np.append(a, n)) if y > x]
            rows.append((int((b - a).sum()), len(a), keep))
        yield pd.DataFrame({"k1": batch["k1"], "k2": batch["k2"], "n_removed": [r[0] for r in rows],
                            "n_spans": [r[1] for r in rows], "keep": [r[2] for r in rows]})


def remove_repeated_passages(docs: DataFrame, text_column: str = "text", id_column: str = "doc_id", length: int = 400,
                             gram: int = 128, shard_bytes: int = 2_000_000) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (binary): each text's UTF-8
    bytes without those covered by a stretch of ``length`` bytes that also starts anywhere else, in
    the same or another row.

    Null texts count as empty. Repeated rows count as separate occurrences. Existing columns of the
    new names are replaced, all others pass through. Cutting may leave part of a character, so
    ``kept`` is binary.
    """
    others = [c for c in docs.columns if c not in ("n_bytes", "n_removed", "n_spans", "kept")]
    given = F.coalesce(F.col(text_column), F.lit(""))
    # In a column of their own, the given columns clash with none made here.
    row, = free_names(docs, "_row")
    keyed = docs.select(F.struct(*docs.columns).alias(row), F.xxhash64(id_column, given).alias("k1"), F.xxhash64(given, F.lit(1)).alias("k2"))
    text = F.coalesce(F.col(row)[text_column], F.lit(""))
    listed = with_text_column(keyed.select("k1", "k2", text.alias("text")).where(F.octet_length("text") >= length), "text", "runs", _RUNS,
                              lambda texts: [runs_of(t, length, gram) for t in texts])
    runs = written(listed.select("k1", "k2", F.octet_length("text").alias("n_bytes"), F.inline("runs")), "runs")
    # Written first, so that the join can split an anchor with very many runs over tasks.
    common = written(runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor"), "anchors")
    shared = written(runs.join(common, "anchor"), "shared-runs")
    kinds = written(shared.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("k1", "k2", "start", "size")).alias("at")), "kinds")
    variants = written(kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("variants")).where("variants > 1"), "variants")
    compared = kinds.join(variants, "anchor").select("anchor", "content", "variants", "at.*")
    wanted = written(compared, "compared-runs")
    total = wanted.agg(F.sum(F.col("size") + length)).first()[0] or 0
    per_block = max(1, shard_bytes // (4 * length))
    located = wanted.groupBy("k1", "k2").agg(F.collect_list(F.struct("anchor", "content", "variants", "start", "size")).alias("runs"))
    # A repeated row has its runs cut out twice; shards drop the second.
    cut = keyed.select("k1", "k2", text.cast("binary").alias("data")).join(located, ["k1", "k2"]) \
        .select("data", F.inline("runs")).select(
            "anchor", "content", F.ceil(F.col("variants") / F.lit(per_block)).cast("int").alias("blocks"),
            F.substring("data", F.col("start").cast("int") + 1, F.col("size") + F.lit(length - 1)).alias("bytes"))
    own = F.pmod(F.xxhash64("content"), F.col("blocks")).cast("int")
    shelf = F.xxhash64(F.lit("shelf"), F.pmod(F.xxhash64("anchor"), F.lit(int(total // shard_bytes) + 1)))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    shards = cut.withColumn("own", own).withColumn("other", other).select(
        F.when(F.col("blocks") == 1, shelf).otherwise(F.xxhash64("anchor", F.least("own", "other"), F.greatest("own", "other"))).alias("shard"),
        "anchor", "content", "bytes")
    parts = shards.groupBy("shard").applyInPandas(_compare(length), "anchor long, content long, a long, b long")
    whole = kinds.where("n > 1").select("anchor", "content", F.lit(0).cast("long").alias("a"),
                                        (F.col("at.size") + F.lit(length - 1)).cast("long").alias("b"))
    repeated = written(parts.join(whole, ["anchor", "content"], "left_anti").unionByName(whole), "repeated")
    spans = shared.join(repeated, ["anchor", "content"]).groupBy("k1", "k2").agg(
        F.max("n_bytes").alias("n_bytes"), F.collect_list(F.struct((F.col("start") + F.col("a")).alias("a"), (F.col("start") + F.col("b")).alias("b"))).alias("spans"))
    cuts = spans.mapInPandas(_kept, "k1 long, k2 long, n_removed long, n_spans long, keep array<struct<a:long,b:long>>")
    data = text.cast("binary")
    pieces = F.transform("keep", lambda s: F.hex(F.substring(data, s["a"].cast("int") + 1, (s["b"] - s["a"]).cast("int"))))
    nothing = F.lit(0).cast("long")
    return keyed.join(cuts, ["k1", "k2"], "left").select(
        *[F.col(row)[c].alias(c) for c in others], F.octet_length(text).cast("long").alias("n_bytes"),
        F.coalesce("n_removed", nothing).alias("n_removed"), F.coalesce("n_spans", nothing).alias("n_spans"),
        F.when(F.col("keep").isNull(), data).otherwise(F.unhex(F.array_join(pieces, ""))).alias("kept"))
