"""Toxicity scores from a classifier that treats identity groups alike.

A logistic model scores which telling words and word beginnings a text holds. Group names often stand beside abuse in
labelled data, so a plain model learns to punish the names. Training therefore swaps the group
names of each labelled text for one another and penalises every change of its score, over all
features that the swap changes: no name adds more to a score than another.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.shipping import ship_by_value
from ..session import written
from .text_columns import with_text_column
from .word_hashes import mix, word_hashes

ship_by_value(__name__)

# Lower-cases A-Z and turns all other ASCII signs but digits into blanks.
_WORDS = bytes(ord(chr(i).lower()) if chr(i).isalnum() or i > 127 else 32 for i in range(128)) + bytes(range(128, 256))
_BEGINNINGS = (4, 6, 7)
_SWAPS = T.ArrayType(T.StructType([T.StructField(side, T.ArrayType(T.LongType())) for side in ("lost", "gained")]))
# Names of groups that a text may mention neutrally.
IDENTITY_TERMS = (
    "women", "men", "girls", "boys", "black", "white", "asian", "latino", "african", "european", "arab",
    "jewish", "muslim", "christian", "hindu", "buddhist", "atheist", "gay", "lesbian", "bisexual", "straight",
    "transgender", "immigrant", "refugee", "disabled", "blind", "deaf", "old", "young")


@dataclass
class ToxicityModel:
    """Weights of word hashes (sorted) and the intercept."""
    words: np.ndarray
    weights: np.ndarray
    intercept: float


def features(texts: list[bytes]) -> list[np.ndarray]:
    """The sorted distinct features of each text: hashes of its words and of their first bytes
    (compounds share their beginning), and again for those seen twice and four times."""
    hashes, at = word_hashes(texts, _WORDS, prefixes=_BEGINNINGS)
    found = []
    for a, b in zip(at[:-1], at[1:]):
        each, count = np.unique(hashes[a:b], return_counts=True)
        found.append(np.unique(np.concatenate((each, mix(each[count >= 2] + np.uint64(2)), mix(each[count >= 4] + np.uint64(4))))))
    return found


def name_swaps(texts: list[bytes], names: list[bytes]) -> list[list[dict]]:
    """For each text the features it loses and gains when each of ``names`` in it becomes the next
    one, the one after that, and so on through all names."""
    place = {name: i for i, name in enumerate(names)}
    # Only words that begin like a name share features with names; the others change nothing.
    starts = {name[:min(_BEGINNINGS)] for name in names}
    found = []
    for text in texts:
        words = [w for w in text.translate(_WORDS).split() if w[:min(_BEGINNINGS)] in starts]
        swaps = []
        if any(w in place for w in words):
            own, *others = features([b" ".join(names[(place[w] + step) % len(names)] if w in place else w for w in words)
                                     for step in range(len(names))])
            swaps = [{"lost": np.setdiff1d(own, other).view(np.int64), "gained": np.setdiff1d(other, own).view(np.int64)} for other in others]
        found.append(swaps)
    return found


def _swap_penalty(swaps: pa.Table, words: np.ndarray) -> np.ndarray:
    """The matrix P for which w P w sums the squared score changes of all swaps (lost, gained, n)."""
    penalty = np.zeros((len(words) + 1, len(words) + 1))
    for at in range(0, swaps.num_rows, 4096):
        part = swaps.slice(at, 4096).to_pydict()
        change = np.zeros((len(part["n"]), len(words) + 1))
        for side, sign in (("lost", -1), ("gained", 1)):
            row = np.repeat(np.arange(len(change)), [len(f) for f in part[side]])
            change[row, np.searchsorted(words, np.array([w for f in part[side] for w in f], np.int64).view(np.uint64))] = sign
        penalty += (change * np.array(part["n"], float)[:, None]).T @ change
    return penalty


def _train(sets: list[np.ndarray], labels: np.ndarray, words: np.ndarray, penalty: np.ndarray, ridge: float,
           rounds: int = 25) -> ToxicityModel:
    """Fit by Newton steps. ``sets`` hold members of ``words`` (sorted); ``penalty`` weighs products of weights."""
    x = np.zeros((len(sets), len(words) + 1), np.float32)
    x[np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.searchsorted(words, np.concatenate(sets))] = 1
    x[:, -1] = 1
    penalty = penalty.copy()
    penalty[np.arange(x.shape[1] - 1), np.arange(x.shape[1] - 1)] += ridge
    w = np.zeros(x.shape[1])
    w[-1] = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - labels) + penalty @ w
        curve = (x * (p * (1 - p) + 1e-6)[:, None].astype(np.float32)).T @ x + penalty
        step = np.linalg.solve(curve + 1e-8 * np.eye(len(w)), slope)
        w -= np.clip(step, -4, 4)
        if np.abs(step).max() < 1e-4:
            break
    return ToxicityModel(words, w[:-1], float(w[-1]))


def fit_toxicity(labelled: DataFrame, text_column: str = "text", label_column: str = "toxic", id_column: str = "doc_id",
                 max_rows: int = 8_000, columns: int = 400, least_share: float = 0.004, ridge: float = 1.0,
                 fairness: float = 10.0, identity_terms: tuple[str, ...] = IDENTITY_TERMS) -> ToxicityModel:
    """Train on about ``max_rows`` labelled rows at most, chosen by a hash of their id.

    Rows with a null label are left out. Features must occur in ``least_share`` of the sample to count.
    With labels of one kind only, every text scores that label's rate.
    """
    usable = labelled.where(F.col(label_column).isNotNull())
    share = min(1.0, max_rows / max(usable.count(), 1))
    sample = usable.where(F.pmod(F.xxhash64(id_column), F.lit(1_000_000)) < F.lit(int(share * 1_000_000)))
    names = sorted({name for term in identity_terms for name in term.encode().translate(_WORDS).split()})
    kept = sample.select(F.col(label_column).cast("double").alias("label"), F.col(text_column).alias("text"))
    both = T.StructType([T.StructField("words", T.ArrayType(T.LongType())), T.StructField("swaps", _SWAPS)])
    told = written(with_text_column(kept, "text", "told", both, lambda texts: [
        {"words": f.view(np.int64), "swaps": s} for f, s in zip(features(texts), name_swaps(texts, names))]).select("label", "told.*"), "features")
    n, toxic = told.agg(F.count(F.lit(1)), F.sum("label")).first()
    identity = np.unique(word_hashes(names)[0])
    if not n or toxic in (0, n):
        return ToxicityModel(identity, np.zeros(len(identity)), 4.0 * (2 * (toxic or 0) / max(n, 1) - 1))
    # How far a feature's share of toxic texts lies from chance, in standard deviations.
    rate = toxic / n
    tell = F.abs(F.col("toxic") - F.col("n") * rate) / F.sqrt(F.col("n") * F.lit(rate * (1 - rate)))
    counts = told.select("label", F.explode("words").alias("word")).groupBy("word") \
        .agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("toxic")).where(F.col("n") >= max(3, least_share * n))
    telling = counts.withColumn("tell", tell).where("tell > 4").orderBy(F.desc("tell"), "word").limit(columns).collect()
    words = np.union1d(np.array([r["word"] for r in telling], np.int64).view(np.uint64), identity)
    used = F.array(*[F.lit(int(w)) for w in words.view(np.int64)])
    rows = told.select("label", F.array_intersect("words", used).alias("words")).toArrow()
    flat = rows["words"].combine_chunks()
    ends = np.cumsum(flat.value_lengths().to_numpy(zero_copy_only=False), dtype=np.int64)
    sets = np.split(flat.flatten().to_numpy().view(np.uint64), ends[:-1])
    # Each name alone counts as one more text, so that names the sample lacks are tied too.
    alone = told.sparkSession.createDataFrame(
        [([{side: f.tolist() for side, f in swap.items()} for swap in swaps],) for swaps in name_swaps(names, names)],
        T.StructType([T.StructField("swaps", _SWAPS)]))
    swaps = told.select("swaps").unionByName(alone).select(F.inline("swaps")) \
        .select(*[F.array_sort(F.array_intersect(side, used)).alias(side) for side in ("lost", "gained")]) \
        .groupBy("lost", "gained").agg(F.count(F.lit(1)).alias("n")).toArrow()
    penalty = fairness / max(len(names) - 1, 1) * _swap_penalty(swaps, words)
    return _train(sets, rows["label"].to_numpy(), words, penalty, ridge)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with ``name``: the probability, from 0 to 1, that a whole text is toxic. Null and
    empty texts score the probability of a text without telling words."""
    def score(texts: list[bytes]) -> list[float]:
        total = np.full(len(texts), model.intercept)
        for i, held in enumerate(features(texts)):
            if len(held):
                where = np.minimum(np.searchsorted(held, model.words), len(held) - 1)
                total[i] += model.weights[held[where] == model.words].sum()
        return (1 / (1 + np.exp(-np.clip(total, -30, 30)))).tolist()
    return with_text_column(docs, text_column, name, T.DoubleType(), score)
