"""Artists that the catalog lists under several ids.

Ids are compared if their names differ by no more than a typing error. How far names, places and songs agree
is then weighed as evidence (Fellegi and Sunter, "A Theory for Record Linkage", 1969): what agreement is worth
comes from the pairs themselves, by expectation maximisation over the few kinds of agreement there are. Missing
places speak neither for nor against.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.keys import numbered
from ..session import written
from .graphs import named_components
from .titles import compared, near_texts

# What follows an artist's own name where guests are listed.
_GUESTS = r"(?i)\s+(?:feat|ft|featuring)\b.*$"
# The first guess counts like this many pairs of each sort, which keeps small catalogs from extremes.
PRIOR_PAIRS = 50
# For each kind of evidence, how often its values are first thought to occur among pairs of one artist
# and among others.
_EVIDENCE = {
    "edits": ((0.4, 0.5, 0.1), (0.4, 0.2, 0.4)),
    "place": ((0.02, 0.98), (0.98, 0.02)),
    "position": ((0.02, 0.98), (0.98, 0.02)),
    "songs": ((0.7, 0.3), (0.95, 0.05)),
}


def _most_common(records: DataFrame, value: Column, name: str) -> DataFrame:
    """The non-NULL ``value`` that most records of an artist id have, ties to the largest."""
    counted = records.select("artist_id", value.alias(name)).where(F.col(name).isNotNull()).groupBy("artist_id", name).agg(F.count(F.lit(1)).alias("n"))
    return counted.groupBy("artist_id").agg(F.max(F.struct("n", name))[name].alias(name))


def match_chances(kinds: list[dict], rounds: int = 100) -> list[float]:
    """The chance of being one artist for each kind of pair: ``n`` pairs that show the same evidence. A value
    of None says nothing."""
    n = np.array([k["n"] for k in kinds], float)
    shares = {name: np.array(start) for name, start in _EVIDENCE.items()}
    prior, chance = 0.5, np.zeros(len(n))
    for _ in range(rounds):
        odds = np.full(len(n), prior / (1 - prior))
        for name, (same, other) in shares.items():
            odds *= [1.0 if k[name] is None else same[k[name]] / other[k[name]] for k in kinds]
        chance = odds / (1 + odds)
        prior = float(np.clip((n @ chance + 1) / (n.sum() + 2), 0.001, 0.999))
        for name, share in shares.items():
            counts = PRIOR_PAIRS * np.array(_EVIDENCE[name])
            for k, weight, c in zip(kinds, n, chance):
                if k[name] is not None:
                    counts[:, k[name]] += weight * np.array((c, 1 - c))
            shares[name] = counts / counts.sum(axis=1, keepdims=True)
    return chance.tolist()


def resolve_artist_identities(catalog: DataFrame, least_chance: float = 0.9) -> DataFrame:
    """(artist_id, entity_id): each artist id of ``catalog`` with the smallest id of the same artist.

    An id is described by what most of its distinct records say; names lose guests ("feat. ..."), outer white space and
    case. Ids of the same description are one artist. Ids without a name stand alone. The text of ids
    is no evidence.
    """
    records = catalog.where(F.col("artist_id").isNotNull()).distinct()
    blank = F.regexp_replace("artist_location", r"\s", "") == ""
    position = F.when(F.col("artist_latitude").isNotNull() & F.col("artist_longitude").isNotNull(), F.struct("artist_latitude", "artist_longitude"))
    described = records.select("artist_id").distinct()
    for value, name in ((F.nullif(compared(F.regexp_replace("artist_name", _GUESTS, "")), F.lit("")), "name"),
                        (F.when(~blank, compared("artist_location")), "place"), (position, "position")):
        described = described.join(_most_common(records, value, name), "artist_id", "left")
    described = written(described, "artists")
    named = described.where(F.col("name").isNotNull())
    profiles = numbered(named.groupBy("name", "place", "position").agg(F.min("artist_id").alias("first_id")), "node")
    same = ["name", "place", "position"]
    members = named.alias("d").join(profiles.alias("p"), [F.col(f"d.{c}").eqNullSafe(F.col(f"p.{c}")) for c in same]).select("artist_id", "node")
    members = written(members, "members")
    names = profiles.select(F.col("name").alias("text")).distinct()
    left, right = (profiles.select(*[F.col(c).alias(f"{side}_{c}") for c in (*same, "first_id", "node")]) for side in ("a", "b"))
    pairs = near_texts(names, names).join(left, F.col("typed") == F.col("a_name")).join(right, F.col("text") == F.col("b_name")) \
        .where(F.col("a_first_id") < F.col("b_first_id"))
    songs = records.where(F.col("title").isNotNull()).join(members, "artist_id").select("node", compared("title").alias("title")).distinct()
    shared = pairs.select("a_node", "b_node").join(songs.withColumnRenamed("node", "a_node"), "a_node") \
        .join(songs.withColumnRenamed("node", "b_node"), ["b_node", "title"]).select("a_node", "b_node", F.lit(1).alias("songs")).distinct()
    agreement = written(pairs.join(shared, ["a_node", "b_node"], "left").select(
        "a_node", "b_node", "edits", (F.col("a_place") == F.col("b_place")).cast("int").alias("place"),
        (F.col("a_position") == F.col("b_position")).cast("int").alias("position"), F.coalesce("songs", F.lit(0)).alias("songs")), "pairs")
    # There are a few dozen kinds at most, however many pairs.
    kinds = [r.asDict() for r in agreement.groupBy(*_EVIDENCE).agg(F.count(F.lit(1)).alias("n")).collect()]
    likely = [k for k, chance in zip(kinds, match_chances(kinds)) if chance >= least_chance]
    fits = F.lit(False)
    for kind in likely:
        every = F.lit(True)
        for name in _EVIDENCE:
            every &= F.col(name).eqNullSafe(F.lit(kind[name]))
        fits |= every
    links = agreement.where(fits).select(F.col("a_node").alias("src"), F.col("b_node").alias("dst"))
    entities = named_components(profiles.select(F.col("first_id").alias("name"), "node"), links)
    members = members.join(profiles.select("node", F.col("first_id").alias("name")), "node").join(entities, "name")
    return described.select("artist_id").join(members, "artist_id", "left") \
        .select("artist_id", F.coalesce("label", "artist_id").alias("entity_id"))
