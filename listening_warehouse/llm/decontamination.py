"""Benchmark passages in training documents, found by q-grams and confirmed by alignment.

A passage of m bytes that occurs with at most e edits keeps m - q + 1 - q e of its q-grams, and
they all lie within e diagonals of one another (the q-gram lemma). A scan counts the q-grams that
a text shares with each benchmark item in overlapping bands of diagonals; bands that reach the
bound are aligned, within the band only, and kept if the alignment needs at most e edits.
Short items must occur word for word.

Texts are compared without regard to case, in any script, with each run of blanks and ASCII
punctuation as one blank.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.shipping import ship_by_value
from .text_columns import free_names, with_text_column
from .toxicity import _WORDS
from .word_hashes import mix, word_hashes

ship_by_value(__name__)

Q = 12
LEAKS = T.ArrayType(T.StructType([T.StructField("item_id", T.LongType()), T.StructField("edits", T.IntegerType())]))
_BITS = 22


def normalised(text: bytes) -> bytes:
    """Case folded, with one blank for each run of blanks and punctuation."""
    if not text.isascii():
        text = text.decode(errors="surrogateescape").casefold().encode(errors="surrogateescape")
    return b" ".join(text.translate(_WORDS).split())


def _grams(data: np.ndarray) -> np.ndarray:
    """A hash of the ``Q`` bytes from each position."""
    n = len(data) - Q + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    four = data.astype(np.uint32)
    four = four[:-1] | (four[1:] << np.uint32(8))
    four = (four[:-2] | (four[2:] << np.uint32(16))).astype(np.uint64)
    return mix(four[:n] * np.uint64(0x9E3779B97F4A7C15) + four[4:n + 4] * np.uint64(0xC2B2AE3D27D4EB4F)
               + four[8:n + 8] * np.uint64(0x165667B19E3779F9))


def banded_edits(passage: np.ndarray, text: np.ndarray, first: int, width: int) -> int:
    """The fewest edits that turn ``passage`` into a stretch of ``text`` starting at ``first`` or up
    to ``width`` bytes later, within that band of diagonals."""
    steps = np.arange(width + 1)
    cost = np.zeros(width + 1, np.int64)
    for i, byte in enumerate(passage):
        at = first + i + steps
        there = np.where((at >= 0) & (at < len(text)), text[np.clip(at, 0, len(text) - 1)], 256)
        cost = np.minimum(cost + (there != byte), np.append(cost[1:] + 1, 1 << 30))
        cost = np.minimum.accumulate(cost - steps) + steps
    end = first + len(passage) + steps
    return int(cost[(end <= len(text)) & (end >= 0)].min(initial=1 << 30))


class PhraseIndex:
    """Short benchmark items, found where a text holds all their words in a row."""

    def __init__(self, items: list[tuple[int, bytes]]):
        self.ids: dict[bytes, list[int]] = {}
        for i, phrase in items:
            self.ids.setdefault(phrase, []).append(i)
        phrases = list(self.ids)
        hashes, at = word_hashes(phrases)
        self.by_size: dict[int, dict[int, bytes]] = {}
        for phrase, a, b in zip(phrases, at[:-1], at[1:]):
            self.by_size.setdefault(int(b - a), {})[int(self._runs(hashes[a:b], int(b - a))[0])] = phrase

    @staticmethod
    def _runs(hashes: np.ndarray, words: int) -> np.ndarray:
        """A hash of the ``words`` words from each position."""
        runs = np.zeros(max(len(hashes) - words + 1, 0), np.uint64)
        for j in range(words):
            runs = mix(runs + hashes[j:j + len(runs)])
        return runs

    def held(self, clean: list[bytes]) -> list[list[int]]:
        """For each normalised text the ids of the items it holds."""
        found: list[list[int]] = [[] for _ in clean]
        if not self.ids:
            return found
        hashes, begins = word_hashes(clean)
        for words, known in self.by_size.items():
            runs = self._runs(hashes, words)
            at = np.flatnonzero(np.isin(runs, np.array(list(known), np.uint64)))
            text = np.searchsorted(begins, at, side="right") - 1
            for i, run in set(zip(text.tolist(), runs[at].tolist())):
                # A run may reach into the next text.
                if b" " + known[run] + b" " in b" " + clean[i] + b" ":
                    found[i] += self.ids[known[run]]
        return found


class PassageIndex:
    """The q-grams of benchmark items, ready to scan texts."""

    def __init__(self, items: list[tuple[int, bytes]], edit_share: float, least_bytes: int):
        kept = [(i, normalised(t)) for i, t in items]
        self.phrases = PhraseIndex([(i, t) for i, t in kept if 0 < len(t) < max(least_bytes, Q)])
        kept = [(i, t) for i, t in kept if len(t) >= max(least_bytes, Q)]
        self.ids = [i for i, _ in kept]
        self.texts = [t for _, t in kept]
        size = np.array([len(t) for t in self.texts], np.int64)
        # Fewer edits where the lemma would otherwise leave no q-gram to count.
        self.edits = np.minimum((size * edit_share).astype(np.int64), (size - Q) // Q)
        self.needed = size - Q + 1 - Q * self.edits
        grams = [_grams(np.frombuffer(t, np.uint8)) for t in self.texts]
        flat = np.concatenate([*grams, np.zeros(0, np.uint64)])
        order = np.argsort(flat, kind="stable")
        self.grams = flat[order]
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.place = np.concatenate([*[np.arange(len(g)) for g in grams], np.zeros(0, np.int64)])[order]
        self.seen = np.zeros(1 << _BITS, bool)
        self.seen[self.grams >> np.uint64(64 - _BITS)] = True

    def leaks(self, texts: list[bytes]) -> list[list[dict]]:
        """For each text the items it holds, with the fewest edits found."""
        found: list[dict[int, int]] = [{} for _ in texts]
        clean = [normalised(t) for t in texts]
        data = np.frombuffer(b"\xff".join(clean), np.uint8)
        begins = np.concatenate(([0], np.cumsum([len(t) + 1 for t in clean], dtype=np.int64)))
        grams = _grams(data)
        at = np.flatnonzero(self.seen[grams >> np.uint64(64 - _BITS)])
        left, right = (np.searchsorted(self.grams, grams[at], side) for side in ("left", "right"))
        many = right - left
        at, left, many = at[many > 0], left[many > 0], many[many > 0]
        if len(at):
            ends = np.cumsum(many)
            entry = np.arange(ends[-1]) + np.repeat(left - ends + many, many)
            item, diagonal = self.item[entry], np.repeat(at, many) - self.place[entry]
            # Each hit counts in the two bands, 2 (e + 1) diagonals wide, that cover it.
            step = self.edits[item] + 1
            band = diagonal // step
            keys = np.concatenate((band, band - 1)) + (1 << 32)
            keys, count = np.unique((np.concatenate((item, item)) << 34) | keys, return_counts=True)
            item, band = keys >> 34, (keys & ((1 << 34) - 1)) - (1 << 32)
            for i, b in zip(item[count >= self.needed[item]], band[count >= self.needed[item]]):
                e = int(self.edits[i])
                first = int(b) * (e + 1)
                text = int(np.searchsorted(begins, min(max(first + len(self.texts[i]) // 2, 0), len(data) - 1), side="right")) - 1
                best = found[text].get(i, e + 1)
                if best:
                    start = first - int(begins[text])
                    own = clean[text]
                    if own.find(self.texts[i], max(start, 0), max(start, 0) + len(self.texts[i]) + 2 * e + 2) >= 0:
                        edits = 0
                    else:
                        edits = banded_edits(np.frombuffer(self.texts[i], np.uint8), np.frombuffer(own, np.uint8), start, 2 * e + 1)
                    if edits < best:
                        found[text][i] = edits
        return [[{"item_id": self.ids[i], "edits": e} for i, e in sorted(f.items())] + [{"item_id": i, "edits": 0} for i in sorted(p)]
                for f, p in zip(found, self.phrases.held(clean))]


def with_leaks(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", edit_share: float = 0.05,
               least_bytes: int = 40, block_bytes: int = 8_000_000) -> DataFrame:
    """``docs`` with ``leaks``: the benchmark items (item_id, text) each whole text holds, with the
    edits needed (at most ``edit_share`` of the item's length).

    Items shorter than ``least_bytes`` after normalising count only without edits and on word
    borders. Null and empty texts hold nothing, and items without words are in no text. The benchmark is sent to the tasks in blocks of
    about ``block_bytes``, each scanned against all documents, so its size is not limited.
    """
    items = benchmark.where(F.col("text").isNotNull() & F.col("item_id").isNotNull())
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(total // block_bytes) + 1
    result, names = docs.drop("leaks"), []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select("item_id", "text").distinct().collect()
        index = PassageIndex([(r["item_id"], r["text"].encode()) for r in rows], edit_share, least_bytes)
        names += free_names(result, f"_leaks_{block}")
        result = with_text_column(result, text_column, names[-1], LEAKS, index.leaks)
    return result.withColumn("leaks", F.concat(*names)).drop(*names)
