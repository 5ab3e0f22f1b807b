"""Personal data in texts: fixed patterns plus spans that several weak labelers agree on.

The base patterns (email, ip, card, phone) decide on their own. Beyond them, wider patterns
propose candidates that the base misses, such as two card numbers in a row. Three weak labelers
vote on every span: a format rule, a gazetteer of known endings and prefixes, and the words before
it. Expectation-maximisation estimates from all votes of the corpus how reliable each labeler is,
without any labelled text; the resulting probabilities train a logistic span classifier, which
decides on the candidates. Votes are counted by pattern, so the estimation sees a few dozen rows
however large the corpus is. All work on texts is Spark SQL functions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .spans import located
from .text_columns import free_names

KINDS = ("email", "ip", "card", "phone")

# The patterns avoid repeated groups and repeated starts, which cost Java stack and quadratic time;
# they match what the plain forms in the comments match.
_BASE = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@(?=[A-Za-z0-9-]++\.[A-Za-z0-9-])"
             r"[A-Za-z0-9-](?:[A-Za-z0-9.-](?<!\.\.))*(?<!\.)",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # [0-9]([\x20-]?[0-9])+
    "card": r"[0-9](?:[0-9\x20-](?<![\x20-][\x20-]))*[0-9]",
    # \+[0-9][\x20().0-9-]+[0-9]
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Texts without these hold no match.
_HINT = {"email": "@", "ip": r"[0-9]\.[0-9]+\.[0-9]", "card": r"[0-9][0-9\x20-]{10}", "phone": r"\+[0-9]"}
_WIDER = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]++\x20?(?:[(\[]dot[)\]]|\.)\x20?[A-Za-z]{2,12}",
    "card": r"(?<![0-9])(?:[0-9]{12,19}|[0-9]{4}[\x20-][0-9]{4}[\x20-][0-9]{4}[\x20-][0-9]{4})(?![0-9])",
    "phone": r"(?<![0-9+.(-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[-.\x20])[0-9]{3}[-.\x20][0-9]{4}(?![0-9])",
}
_WIDER_HINT = {"email": r"(?:\(at\)|\[at\])", "card": r"[0-9][0-9\x20-]{10}", "phone": r"[0-9]{3}[-.\x20][0-9]{4}"}
# What known addresses end in, cards begin with (issuer digits) and phone numbers begin with.
_LISTED = {"email": r"\.(?:com|org|net|edu|gov|io|info|de|fr|es|uk)$", "ip": r"^(?!0|127\.|255\.)", "card": r"^[3-6]", "phone": r"^(?:\+|\(?[2-9])"}
_NEARBY = {"email": r"(?i)(?:mail|contact|write|reach)", "ip": r"(?i)(?:\bip\b|server|host|address|login)",
           "card": r"(?i)(?:card|visa|credit|debit|account|pay)", "phone": r"(?i)(?:phone|tel|call|fax|mobile|contact)"}
VOTES = ("format", "listed", "nearby")


def _luhn(digits: Column) -> Column:
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        (d.cast("int") * 2 / 10).cast("int") + d.cast("int") * 2 % 10))
    return F.aggregate(values, F.lit(0), lambda s, v: s + v) % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return found.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.when(F.char_length(digits).between(12, 19), _luhn(digits)).otherwise(F.lit(False))
    return F.char_length(digits).between(9, 15)


def _spans(text: Column, patterns: dict[str, str], hints: dict[str, str], base: bool) -> Column:
    """Spans with kind (its number), start, end, base and the votes."""
    empty = F.array().cast("array<struct<start:int,kind:int,end:int,base:boolean,format:boolean,listed:boolean,nearby:boolean>>")

    def of(kind: str) -> Column:
        found = located(text, patterns[kind])
        if base:
            found = F.filter(found, lambda s: _valid(kind, s["text"]))
        told = F.transform(found, lambda s: F.struct(
            s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), s["end"].alias("end"), F.lit(base).alias("base"),
            (F.lit(True) if base else _valid(kind, s["text"])).alias("format"),
            s["text"].rlike(_LISTED[kind]).alias("listed"), s["before"].rlike(_NEARBY[kind]).alias("nearby")))
        return F.when(text.rlike(hints[kind]), told).otherwise(empty)
    return F.concat(*[of(kind) for kind in patterns])


def with_spans(docs: DataFrame, text_column: str = "text", name: str = "spans") -> DataFrame:
    """``docs`` with all base spans and those candidates that overlap none of them."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    base, more = free_names(docs, "_base", "_more")
    found = docs.withColumn(base, _spans(text, _BASE, _HINT, True)).withColumn(more, _spans(text, _WIDER, _WIDER_HINT, False))
    apart = F.filter(more, lambda c: ~F.exists(base, lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"])))
    return found.withColumn(name, F.concat(base, apart)).drop(base, more)


@dataclass
class SpanClassifier:
    """For each kind, the log odds of a true span: an intercept and a weight for each vote."""
    weights: dict[int, list[float]]

    def accepts(self, span: Column, least: float = 0.8) -> Column:
        """Whether a span is a base one or likely enough to be personal data."""
        decided = F.lit(False)
        for kind, (start, *weights) in self.weights.items():
            total = F.lit(start) + sum(F.when(span[v], F.lit(w)).otherwise(F.lit(0.0)) for v, w in zip(VOTES, weights))
            decided = F.when(span["kind"] == kind, total >= math.log(least / (1 - least))).otherwise(decided)
        return span["base"] | decided


def _reliabilities(patterns: list[tuple[tuple[bool, ...], int]], base: list[bool], rounds: int = 100) -> list[float]:
    """The probability that each vote pattern marks a true span. Labelers are taken as independent
    given the truth; two pseudo-counts for "better than chance" keep silent labelers in place.
    ``base`` patterns are known to be true and anchor the estimate."""
    hit, slip, share = [0.9] * len(VOTES), [0.2] * len(VOTES), 0.5
    truth = [0.5] * len(patterns)
    for _ in range(rounds):
        for i, (votes, _) in enumerate(patterns):
            yes, no = share, 1 - share
            for v, h, s in zip(votes, hit, slip):
                yes, no = yes * (h if v else 1 - h), no * (s if v else 1 - s)
            truth[i] = 0.99 if base[i] else yes / (yes + no)
        real = sum(t * n for t, (_, n) in zip(truth, patterns))
        false = sum((1 - t) * n for t, (_, n) in zip(truth, patterns))
        share = (real + 1) / (real + false + 2)
        for j in range(len(VOTES)):
            hit[j] = (sum(t * n for t, (v, n) in zip(truth, patterns) if v[j]) + 1.8) / (real + 2)
            slip[j] = (sum((1 - t) * n for t, (v, n) in zip(truth, patterns) if v[j]) + 0.4) / (false + 2)
    return truth


def _logistic(patterns: list[tuple[tuple[bool, ...], int]], truth: list[float], rounds: int = 3000, rate: float = 0.5) -> list[float]:
    total = sum(math.log1p(n) for _, n in patterns)
    w = [0.0] * (1 + len(VOTES))
    for _ in range(rounds):
        slope = [0.0] * len(w)
        for (votes, n), t in zip(patterns, truth):
            x = (1, *votes)
            p = 1 / (1 + math.exp(-sum(a * b for a, b in zip(w, x))))
            for j, b in enumerate(x):
                slope[j] += math.log1p(n) / total * (t - p) * b
        w = [a + rate * (g - 0.001 * a) for a, g in zip(w, slope)]
    return w


def fit_spans(found: DataFrame, name: str = "spans") -> SpanClassifier:
    """Learn from the votes in the ``spans`` of all documents."""
    counts = found.select(F.inline(name)).groupBy("kind", "base", *VOTES).count().collect()  # at most 16 rows a kind
    weights = {}
    for kind in range(len(KINDS)):
        # A span without any vote is the example of what is no personal data.
        own = [r for r in sorted(counts) if r["kind"] == kind]
        patterns = [((r["format"], r["listed"], r["nearby"]), r["count"]) for r in own]
        patterns.append(((False,) * len(VOTES), 1 + sum(n for _, n in patterns) // 10))
        weights[kind] = _logistic(patterns, _reliabilities(patterns, [r["base"] for r in own] + [False]))
    return SpanClassifier(weights)


def accepted(classifier: SpanClassifier, name: str = "spans") -> Column:
    """The accepted spans by start, then kind as listed in ``KINDS``."""
    return F.array_sort(F.filter(name, lambda s: classifier.accepts(s)))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in square brackets. Of overlapping spans the
    first one counts."""
    kinds = F.array(*[F.lit(f"[{k}]") for k in KINDS])
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, s: Column) -> Column:
        parts = F.concat(state["parts"], F.array(F.substr(text, state["at"] + 1, s["start"] - state["at"]), F.get(kinds, s["kind"])))
        return F.when(s["start"] < state["at"], state).otherwise(F.struct(s["end"].alias("at"), parts.alias("parts")))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        spans, start, step, lambda state: F.concat(F.array_join(state["parts"], ""), F.substr(text, state["at"] + 1))))


def mask_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with the personal data of each whole text masked; null texts stay null. Other columns
    pass through unchanged."""
    classifier = fit_spans(with_spans(docs.select(text_column), text_column, "_spans"), "_spans")
    return with_spans(docs, text_column, "_spans").withColumn(text_column, masked(F.col(text_column), accepted(classifier, "_spans"))).drop("_spans")
