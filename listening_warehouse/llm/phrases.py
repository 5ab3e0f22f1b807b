"""Phrases that occur far more often than their parts suggest, counted by Rabin-Karp fingerprints.

1. Running polynomial sums give a fingerprint to every run of one, two and three words of a slice of
   texts at once.
2. Most phrases are rare. Pairs of words are counted by fingerprint alone, which shuffles little; a filter of
   fixed size keeps those that may be frequent. Then three words are counted where both of their pairs
   pass, and filtered likewise. The filters let rare phrases through, the more the fuller they are, but
   lose no frequent one.
3. For what passes, each slice sends one row per fingerprint: how often it occurs, a second, independent
   hash, and a pointer to one occurrence. Spark adds up the counts, and rare fingerprints go.
4. The pointers of the frequent ones lead back to the texts, where their phrases are read. Where the
   second hash tells that different phrases share a fingerprint, all its occurrences are read from the
   texts and counted by what they say.
5. Phrases are scored against the counts of their parts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.shipping import ship_by_value
from ..session import written
from .word_hashes import mix

ship_by_value(__name__)

LONGEST = 3
# Two odd bases give each phrase two hashes.
_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
_BREAKS = b".,;:!?\n\x0b\x0c\r"
_BREAK = re.compile(rb"[.,;:!?\n-\r]")
_WORD = rb"[^ \t.,;:!?\n-\r]+"
_PHRASES = [re.compile(_WORD + rb"(?:[ \t]+" + _WORD + b"){%d}" % more) for more in range(LONGEST)]
# A pointer holds the top bits of a document's hash, the place of the phrase's first byte, cut to
# _PLACE_BITS, and its number of words.
_SIZE_BITS, _PLACE_BITS = 2, 26
_DOC_SHIFT = _SIZE_BITS + _PLACE_BITS
_SLICE_BYTES = 1 << 20
# Positions of a filter; each is one bit.
_FILTER_BITS = 27
_BITMAP = 32_768
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _sums(values: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray]:
    """(sums, back): ``(sums[b] - sums[a]) * back[a]`` depends on ``values[a:b]`` alone."""
    if base not in _powers or len(_powers[base][0]) <= len(values):
        steps = np.full((2, max(len(values), _SLICE_BYTES) + 4096), ((base,), (pow(base, -1, 1 << 64),)), np.uint64)
        steps[:, 0] = 1
        _powers[base] = tuple(np.cumprod(steps, axis=1))
    power, back = _powers[base]
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[:len(values)], out=sums[1:])
    return sums, back


def _passes(seen: np.ndarray, key: np.ndarray) -> np.ndarray:
    place = key & np.uint64((1 << _FILTER_BITS) - 1)
    return (seen[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def phrase_hashes(texts: list[bytes], lang: np.ndarray, bits: int, filters: tuple[np.ndarray, ...] = (), longest: int = LONGEST,
                  checked: bool = True) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray | None]]:
    """For one, two and more words: (words, text, place, key, check) of each phrase, A-Z lower-cased: the
    text that holds it, the place of its first byte there, its fingerprint of ``bits`` bits and its
    second hash, both different for each language.

    ``filters`` hold the fingerprints of two, three and more words that count. Phrases of which a part
    doesn't pass are left out too."""
    data = np.frombuffer(b"\n".join([*texts, b""]).lower(), np.uint8)
    breaks = np.zeros(256, bool)
    breaks[list(_BREAKS)] = True
    blank = breaks.copy()
    blank[list(b" \t")] = True
    edge = np.diff(np.concatenate(([True], blank[data], [True])).astype(np.int8))
    starts, stops = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    piece = np.cumsum(breaks[data])[starts] if len(starts) else starts
    begins = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)))
    text = np.searchsorted(begins, starts, side="right") - 1
    letters = mix(np.arange(1, 257, dtype=np.uint64))[data]
    hashes = []
    for base in _BASES[:1 + checked]:
        sums, back = _sums(letters, base)
        hashes.append(_sums(mix((sums[stops] - sums[starts]) * back[starts]), base))
    counts = np.ones(len(starts), bool)
    for size in range(1, longest + 1):
        first = np.flatnonzero(counts)
        key, *check = (mix((sums[first + size] - sums[first]) * back[first] + np.uint64(size)) for sums, back in hashes)
        own = lang[text[first]]
        key = mix(key ^ own) >> np.uint64(64 - bits)
        if 2 <= size < len(filters) + 2:
            passes = _passes(filters[size - 2], key)
            counts[first[~passes]] = False
            first, key, own, check = first[passes], key[passes], own[passes], [c[passes] for c in check]
        yield size, text[first], (starts - begins[text])[first], key, check[0] + own if check else None
        # The next size needs both of its parts, and all words in one piece.
        counts = counts[:-1] & counts[1:]
        counts &= piece[:len(counts)] == piece[size:]


def _sections(text: bytes) -> Iterator[tuple[int, bytes]]:
    """A long text cut at breaks, which no phrase crosses, with the place of each section."""
    at = 0
    while len(text) - at > _SLICE_BYTES:
        end = max(text.rfind(sign, at, at + _SLICE_BYTES) for sign in _BREAKS)
        if end < 0:
            later = _BREAK.search(text, at + _SLICE_BYTES)
            end = later.start() if later else len(text)
        yield at, text[at:end + 1]
        at = end + 1
    yield at, text[at:]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]]:
    """(sections, language, document, place) for about ``_SLICE_BYTES`` of text at a time."""
    for batch in batches:
        held, size = [], 0
        for text, lang, doc in zip(batch.column("_text"), batch.column("_lang_key").to_pylist(), batch.column("_doc").to_pylist()):
            for at, section in _sections(text.as_py() or b""):
                held.append((section, lang, doc, at))
                size += len(section)
                if size >= _SLICE_BYTES:
                    yield _columns(held)
                    held, size = [], 0
        if held:
            yield _columns(held)


def _columns(held: list[tuple]) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    sections, lang, doc, at = zip(*held)
    return list(sections), np.array(lang, np.int64).view(np.uint64), np.array(doc, np.int64).view(np.uint64), np.array(at, np.uint64)


def _count_keys(bits: int, filters: tuple[np.ndarray, ...]):
    """Rows (fingerprint, n) for the phrases of a slice that are one word longer than the filters' longest."""
    longest = len(filters) + 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, lang, _, _ in _slices(batches):
            for size, _, _, key, _ in phrase_hashes(texts, lang, bits, filters, longest, checked=False):
                if size == longest:
                    key, n = np.unique(key, return_counts=True)
                    yield pa.RecordBatch.from_pydict({"fingerprint": key.view(np.int64), "n": n})
    return run


def _filter_of(fingerprints: DataFrame) -> np.ndarray:
    """A bit for each fingerprint, at its lowest ``_FILTER_BITS`` bits: 16 MB, however many there are."""
    place = F.col("fingerprint").bitwiseAND(F.lit((1 << _FILTER_BITS) - 1))
    parts = fingerprints.groupBy((place / _BITMAP).cast("int").alias("part")).agg(F.bitmap_construct_agg(place % _BITMAP).alias("bits"))
    seen = np.zeros(((1 << _FILTER_BITS) // _BITMAP, _BITMAP // 8), np.uint8)
    for row in parts.toLocalIterator():
        seen[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return seen.reshape(-1)


def _count(bits: int, filters: tuple[np.ndarray, ...]):
    """Rows (fingerprint, check, n, pointer), one for each phrase and language of a slice. All words of a
    language count as its phrase of no words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, lang, doc, at in _slices(batches):
            doc = (doc >> np.uint64(_DOC_SHIFT)) << np.uint64(_DOC_SHIFT)
            keys, checks, pointers, weights = [mix(lang) >> np.uint64(64 - bits)], [lang], [doc], []
            for size, text, place, key, check in phrase_hashes(texts, lang, bits, filters):
                keys.append(key)
                checks.append(check)
                place = (at[text] + place.astype(np.uint64)) & np.uint64((1 << _PLACE_BITS) - 1)
                pointers.append(doc[text] | (place << np.uint64(_SIZE_BITS)) | np.uint64(size))
                weights = weights or [np.bincount(text, minlength=len(texts))]
                weights.append(np.ones(len(text), np.int64))
            key, check, pointer, weight = (np.concatenate(x) for x in (keys, checks, pointers, weights))
            order = np.argsort(key)
            key, check = key[order], check[order]
            new = np.flatnonzero(np.concatenate(([True], (key[1:] != key[:-1]) | (check[1:] != check[:-1]))))
            yield pa.RecordBatch.from_pydict({
                "fingerprint": key[new].view(np.int64), "check": check[new].view(np.int64),
                "n": np.add.reduceat(weight[order], new), "pointer": pointer[order][new].view(np.int64)})
    return run


def _phrase_at(text: bytes, place: int, size: int) -> Iterator[bytes]:
    """What a pointer may mean: phrases of ``size`` words at ``place`` or whole multiples of the cut beyond."""
    for at in range(place, len(text), 1 << _PLACE_BITS):
        if found := _PHRASES[size - 1].match(text, at):
            yield b" ".join(re.split(rb"[ \t]+", found[0].lower()))


def _read(bits: int):
    """The phrases that pointers lead to. A pointer may fit several documents, so each phrase must have
    the fingerprint it is read for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, lang, key, wanted in zip(*(batch.column(c).to_pylist() for c in ("_text", "_lang", "_lang_key", "wanted"))):
                for w in wanted:
                    size, place = w["pointer"] & (1 << _SIZE_BITS) - 1, w["pointer"] >> _SIZE_BITS & (1 << _PLACE_BITS) - 1
                    for phrase in _phrase_at(text or b"", place, size) if size else (b"",):
                        rows.append((lang, phrase, size, w["n"], w["fingerprint"], key))
            if not rows:
                continue
            lang, phrase, size, n, wanted, key = zip(*rows)
            size, key = np.array(size), np.array(key, np.int64).view(np.uint64)
            own = mix(key) >> np.uint64(64 - bits)
            for words, text, place, hashed, _ in phrase_hashes(list(phrase), key, bits, checked=False):
                whole = (place == 0) & (size[text] == words)
                own[text[whole]] = hashed[whole]
            right = own.view(np.int64) == np.array(wanted, np.int64)
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array(lang, pa.string()), "phrase": pa.array([p.decode(errors="replace") for p in phrase], pa.string()),
                "size": pa.array(size, pa.int32()), "n": pa.array(n, pa.int64())}).filter(pa.array(right))
    return run


def frequent_phrases(docs: DataFrame, least: int = 10, text_column: str = "text", lang_column: str = "lang",
                     id_column: str = "doc_id", bits: int = 64) -> DataFrame:
    """(lang, phrase, size, n): phrases of one to three words that occur at least ``least`` times in the
    texts of a language, overlaps included, and under size 0 the number of all its words.

    A-Z are lower-cased. Phrases end at line breaks and ``.,;:!?``; their words are parted by blanks and tabs and
    joined by one blank here. Null texts are empty, texts without a language count as ``und``, and each row
    counts, repeated or not. ``bits`` is the width of the fingerprints; fewer only make more of them collide.
    """
    lang = F.coalesce(F.col(lang_column).cast("string"), F.lit("und"))
    texts = docs.select(F.col(text_column).cast("binary").alias("_text"), lang.alias("_lang"), F.xxhash64(lang).alias("_lang_key"),
                        F.xxhash64(F.col(id_column), F.col(text_column), lang).alias("_doc"))
    filters: tuple[np.ndarray, ...] = ()
    for _ in range(2, LONGEST + 1):
        seen = texts.drop("_lang", "_doc").withColumn("_doc", F.lit(0).cast("long")).mapInArrow(_count_keys(bits, filters), "fingerprint long, n long")
        filters += (_filter_of(seen.groupBy("fingerprint").agg(F.sum("n").alias("n")).where(F.col("n") >= least)),)
    counts = texts.drop("_lang").mapInArrow(_count(bits, filters), "fingerprint long, check long, n long, pointer long")
    totals = written(counts.groupBy("fingerprint").agg(
        F.sum("n").alias("n"), F.min("check").alias("low"), F.max("check").alias("high"), F.min("pointer").alias("pointer"))
        .where(F.col("n") >= least), "phrases")

    def read(rows: DataFrame) -> DataFrame:
        wanted = written(rows.groupBy(F.shiftrightunsigned("pointer", _DOC_SHIFT).alias("_key"))
                       .agg(F.collect_list(F.struct("fingerprint", "pointer", "n")).alias("wanted")), "pointers")
        found = texts.withColumn("_key", F.shiftrightunsigned("_doc", _DOC_SHIFT)).join(wanted, "_key")
        return found.drop("_key", "_doc").mapInArrow(_read(bits), "lang string, phrase string, size int, n long")

    clear = read(totals.where("low = high")).distinct()
    mixed = totals.where("low <> high").select("fingerprint")
    if mixed.isEmpty():
        return clear
    # Each slice's row is of one phrase, so its text tells the phrases of a fingerprint apart. Rows that
    # repeat an id and a text are read once for each, so the texts they point to are taken once.
    apart = counts.join(mixed, "fingerprint", "left_semi").groupBy("fingerprint", "check").agg(F.sum("n").alias("n"), F.min("pointer").alias("pointer"))
    return clear.unionByName(read(apart).distinct().where(F.col("n") >= least))


def _inner(words: Column, start: int, size: int) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def collocations(docs: DataFrame, first: int = 2000, least: int = 10, percent: int = 50, **columns) -> DataFrame:
    """The ``first`` phrases of two or three words of each language that hold together best.

    lang, rank (from 1), phrase, a (its occurrences), l and r (those of the two parts of its weakest cut), n
    (all words of the language) and score, a million times a * a / (l * r), rounded down. Phrases that make up
    part of a longer one are left out if that has at least ``percent`` of their occurrences. Ties in score go
    by a, then by phrase. ``columns`` are those of ``frequent_phrases``, which also tells how odd rows count.
    """
    known = written(frequent_phrases(docs, least, **columns), "phrases")
    words = F.split("phrase", " ")
    long = known.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), words.alias("words"))
    cuts = long.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "size", "a", "k", _inner(F.col("words"), 1, F.col("k")).alias("head"),
        _inner(F.col("words"), F.col("k") + 1, F.col("size")).alias("tail"))
    for part, name in (("head", "l"), ("tail", "r")):
        cuts = cuts.join(known.where("size > 0").select("lang", F.col("phrase").alias(part), F.col("n").alias(name)), ["lang", part])
    # Products of counts pass 64 bits; decimals of 38 digits hold them.
    big = {c: F.col(c).cast("decimal(15,0)") for c in ("a", "l", "r")}
    scored = cuts.withColumn("above", big["a"] * big["a"] * F.lit(1_000_000).cast("decimal(7,0)")).withColumn("below", big["l"] * big["r"])
    weakest = scored.groupBy("lang", "phrase", "size", "a").agg(F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r")).alias("cut"))
    longer = long.where("size > 2").withColumn("inner", F.explode(F.array(_inner(F.col("words"), 1, 2), _inner(F.col("words"), 2, 2)))) \
        .groupBy("lang", F.col("inner").alias("phrase")).agg(F.max("a").alias("longer"))
    whole = weakest.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < percent * F.col("a"), F.lit(True)))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = whole.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= first)
    sizes = known.where("size = 0").select("lang", "n")
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
