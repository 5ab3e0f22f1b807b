"""The items that suit each user best, where a score is the inner product of two factor vectors.

No score exceeds the product of the two vectors' lengths. So items are put into blocks by length, every user
meets the block of the longest first, and meets another only if one of its items could still be among
the user's best. That leaves out no item that belongs in the result.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.shipping import ship_by_value
from ..session import written

ship_by_value(__name__)

# Scores held in memory at a time.
_SCORES = 1 << 21
# Products of whole blocks are rounded in ways that vary with an item's place, so bounds on them get some room.
_ROOM = 1.0001


def _with_length(factors: DataFrame) -> DataFrame:
    squares = F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    return factors.select("id", "features", F.sqrt(squares).alias("length"))


def _matrix(factors: pa.Table) -> np.ndarray:
    return np.asarray(factors["features"].combine_chunks().flatten()).reshape(len(factors), -1)


def _best_of_block(k: int):
    """Up to ``k`` items of one block for each of its users, all scored above the user's ``least``."""
    def run(users: pa.Table, items: pa.Table) -> pa.Table:
        if not len(items):
            return pa.table({"id": pa.array([], pa.int32()), "item": pa.array([], pa.int32()), "score": pa.array([], pa.float32())})
        vectors, others = _matrix(users), _matrix(items)
        user_ids, item_ids, least = (np.asarray(c) for c in (users["id"], items["id"], users["least"]))
        step, last, found = max(1, _SCORES // len(item_ids)), min(k, len(item_ids)), []
        for begin in range(0, len(user_ids), step):
            mine = vectors[begin:begin + step]
            rough = mine @ others.T
            kth = np.partition(rough, -last, axis=1)[:, -last]
            from_score = np.maximum(kth, least[begin:begin + step]) - np.abs(kth) * np.float32(_ROOM - 1)
            row, column = np.nonzero(rough >= from_score[:, None])
            scores = np.einsum("ij,ij->i", mine[row], others[column], dtype=np.float64).astype(np.float32)
            above = scores > least[begin + row]
            row, item, scores = row[above], item_ids[column[above]], scores[above]
            order = np.lexsort((-item, -scores, row))
            order = order[np.arange(len(order)) - np.searchsorted(row[order], row[order]) < k]
            found.append((user_ids[begin + row[order]], item[order], scores[order]))
        return pa.table(dict(zip(("id", "item", "score"), (np.concatenate(c) for c in zip(*found)))))
    return run


def _scored(users: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """(id, item, score) of the best items for ``users``, each in the ``block`` its row names."""
    meetings = users.select(F.col("block").alias("met_in"), F.col("team").alias("met_by")).distinct()
    met = items.join(F.broadcast(meetings), F.col("block") == F.col("met_in")).drop("block")
    return users.groupBy("block", "team").cogroup(met.groupBy("met_in", "met_by")) \
        .applyInArrow(_best_of_block(k), "id int, item int, score float")


def _in_teams(users: DataFrame, size: int) -> DataFrame:
    return users.withColumn("team", F.pmod(F.xxhash64("id"), F.lit(math.ceil(users.count() / size) or 1)))


def blocks_to_meet(users: DataFrame, found: DataFrame, blocks: DataFrame, k: int) -> DataFrame:
    """``users`` with ``least``, the score of their ``k``-th best item in ``found``; only those for whom one
    of ``blocks`` may hold an item that scores higher."""
    kth = found.groupBy("id").agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).alias("least"))
    longest = blocks.agg(F.max("longest").alias("longest"))
    return users.join(kth, "id", "left").withColumn("least", F.coalesce("least", F.lit(float("-inf")).cast("float"))) \
        .join(F.broadcast(longest), F.col("length") * F.col("longest") * _ROOM > F.col("least")).drop("longest")


def best_matches(users: DataFrame, items: DataFrame, k: int, block: int = 16_384) -> DataFrame:
    """(id, item, score, rank): the ``k`` items with the highest scores for each user, best first, from the
    factors (id, features) of both. Of equal scores, the larger item id
    comes first; only between blocks may another of them be left out."""
    users = written(_with_length(users), "user-factors")
    count = math.ceil(items.count() / block) or 1
    # A range of lengths to each partition, the longest in the first.
    ordered = _with_length(items).repartitionByRange(count, F.desc("length"), "id")
    items = written(ordered.withColumn("block", F.spark_partition_id()), "item-factors")
    blocks = items.groupBy("block").agg(F.max("length").alias("longest"))
    first = _in_teams(users, block // 4).withColumn("block", F.lit(0)).withColumn("least", F.lit(float("-inf")).cast("float"))
    found = written(_scored(first, items, k), "first-matches")
    later = blocks.where("block > 0")
    waiting = written(blocks_to_meet(users, found, later, k), "waiting-users")
    meetings = _in_teams(waiting, 2 * block).join(F.broadcast(later), F.col("length") * F.col("longest") * _ROOM > F.col("least"))
    best = Window.partitionBy("id").orderBy(F.desc("score"), F.desc("item"))
    return found.unionByName(_scored(meetings, items, k)).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
