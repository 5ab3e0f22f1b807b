"""Byte-level BPE encoding and decoding.

Spark cuts each text into words by the tokenizer's split pattern. Arrow batches of words are
then dictionary-encoded, so ranked merges are folded over the bytes of *distinct* words only,
and ids are put together by array indexing. Decoding joins the tokens' bytes. Nothing is
shuffled, and a task holds one slice of documents at a time.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.shipping import ship_by_value

ship_by_value(__name__)

# Contractions, words, numbers, other signs, trailing white space, white space.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{IsWhite_Space}\p{L}\p{N}]+"
         r"|\p{IsWhite_Space}+(?!\P{IsWhite_Space})|\p{IsWhite_Space}+")
# Words a task remembers before it starts afresh, and documents it handles at a time.
_REMEMBERED, _SLICE = 500_000, 512


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to ids from a rank file: base64 bytes and id on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def fold(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one word: the adjacent pair whose joined bytes rank lowest merges, leftmost
    first, until no pair is in the vocabulary."""
    if word in ranks:
        return [ranks[word]]
    if len(word) > 128:
        return _fold_long(word, ranks)
    parts = [word[i:i + 1] for i in range(len(word))]
    joined = [ranks.get(a + b, _NONE) for a, b in zip(parts, parts[1:])]
    while joined:
        low = min(joined)
        if low == _NONE:
            break
        i = joined.index(low)
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
        del joined[i]
        if i:
            joined[i - 1] = ranks.get(parts[i - 1] + parts[i], _NONE)
        if i < len(joined):
            joined[i] = ranks.get(parts[i] + parts[i + 1], _NONE)
    return [ranks[p] for p in parts]


_NONE = 1 << 40


def _fold_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same merges by a heap over linked parts, so a word of n bytes costs n log n."""
    n = len(word)
    end, before, after = list(range(1, n + 1)), list(range(-1, n - 1)), list(range(1, n + 1))
    heap: list[tuple[int, int, int]] = []

    def offer(i: int) -> None:
        if i >= 0 and after[i] < n:
            rank = ranks.get(word[i:end[after[i]]])
            if rank is not None:
                heapq.heappush(heap, (rank, i, end[after[i]]))
    for i in range(n - 1):
        offer(i)
    gone = bytearray(n)
    while heap:
        _, i, stop = heapq.heappop(heap)
        if gone[i] or after[i] >= n or end[after[i]] != stop:
            continue
        j = after[i]
        gone[j] = 1
        end[i], after[i] = end[j], after[j]
        if after[i] < n:
            before[after[i]] = i
        offer(i)
        offer(before[i])
    return [ranks[word[i:end[i]]] for i in range(n) if not gone[i]]


def _gather(flat: np.ndarray, starts: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join the pieces ``picks`` of a ragged array; also the running total of their lengths."""
    size = (starts[1:] - starts[:-1])[picks]
    total = np.concatenate(([0], np.cumsum(size)))
    shift = np.repeat(starts[picks] - total[:-1], size)
    return flat[np.arange(total[-1]) + shift], total


def _encode(ranks: dict[bytes, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, list[int]] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, _SLICE):
                part = batch.slice(at, _SLICE)
                words = part.column(part.num_columns - 1)
                coded = words.flatten().dictionary_encode()
                if len(known) > _REMEMBERED:
                    known.clear()
                ids = []
                for word in coded.dictionary.to_pylist():
                    found = known.get(word)
                    if found is None:
                        found = known[word] = fold(word.encode(), ranks)
                    ids.append(found)
                flat = np.array([i for word in ids for i in word], np.int32)
                starts = np.concatenate(([0], np.cumsum([len(word) for word in ids], dtype=np.int64)))
                tokens, total = _gather(flat, starts, coded.indices.to_numpy())
                offsets = np.concatenate(([0], np.cumsum(words.value_lengths().to_numpy(zero_copy_only=False), dtype=np.int64)))
                lists = pa.ListArray.from_arrays(pa.array(total[offsets], pa.int32()), pa.array(tokens, pa.int32()))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], lists], [*part.schema.names[:-1], "ids"])
    return run


def _decode(ranks: dict[bytes, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        flat = np.frombuffer(b"".join(tokens), np.uint8)
        starts = np.concatenate(([0], np.cumsum([len(t) for t in tokens], dtype=np.int64)))
        for batch in batches:
            for at in range(0, batch.num_rows, _SLICE):
                part = batch.slice(at, _SLICE)
                ids = part.column(part.num_columns - 1)
                data, total = _gather(flat, starts, ids.flatten().to_numpy())
                offsets = np.concatenate(([0], np.cumsum(ids.value_lengths().to_numpy(zero_copy_only=False), dtype=np.int64)))
                texts = pa.Array.from_buffers(pa.binary(), len(part), [
                    None, pa.py_buffer(total[offsets].astype(np.int32).tobytes()), pa.py_buffer(data.tobytes())])
                yield pa.RecordBatch.from_arrays([*part.columns, texts], [*part.schema.names, "decoded"])
    return run


def encode(docs: DataFrame, ranks: dict[bytes, int], text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (all but the text, if not given) and ``ids`` (array<int>): the tokens
    of each whole text, without special tokens. Null and empty texts have no tokens. A kept
    column named ``ids`` gives way to the new one."""
    kept = [c for c in (docs.columns if keep is None else keep) if c not in ("ids", "_words") and (keep is not None or c != text_column)]
    words = docs.select(*kept, F.regexp_extract_all(F.coalesce(text_column, F.lit("")), F.lit(SPLIT), 0).alias("_words"))
    schema = T.StructType([*words.schema.fields[:-1], T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return words.mapInArrow(_encode(ranks), schema)


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with ``decoded`` (binary): the bytes its ``ids`` stand for. A null list of ids
    decodes to no bytes."""
    others = [c for c in encoded.columns if c not in ("ids", "decoded")]
    ordered = encoded.select(*others, F.coalesce("ids", F.array().cast("array<int>")).alias("ids"))
    return ordered.mapInArrow(_decode(ranks), T.StructType([*ordered.schema.fields, T.StructField("decoded", T.BinaryType())]))
