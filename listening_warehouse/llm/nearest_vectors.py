"""Approximate nearest neighbours by cross-polytope hashing.

A hash table turns unit vectors pseudo-randomly (three rounds of random signs and a fast Hadamard
transform) and files each under its nearest signed axis, then, turned once more, under the nearest
of a few more axes (Andoni and others, "Practical and Optimal LSH for Angular Distance", 2015).
What a query has along the two axes of a bucket tells how likely its neighbours lie there. It looks
into every bucket above a threshold, its reach, and ranks what it finds by the exact inner product.

The reach is measured, not guessed: a few queries are answered exactly, and the reach is set so that
the tables would have shown them the wished share of their neighbours. So the work falls as the
neighbours of a table come closer, and vectors of any mix of lengths keep their recall.

Buckets meet their queries in cells of bounded size: a bucket or a set of queries beyond the
bound is cut into blocks and every block of one meets every block of the other, so nothing is
capped and no task holds a whole hot bucket. A cell returns only the best of each query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.shipping import ship_by_value
from ..session import written

ship_by_value(__name__)

_FINE = 16  # axes of the second turn
_SIDES = 2 * _FINE  # bucket = signed first axis * _SIDES + signed second axis
_ROWS = 512  # vectors turned at once


def hadamard(x: np.ndarray) -> np.ndarray:
    """The fast Walsh-Hadamard transform of each row, orthonormal; rows are a power of two long."""
    n, width, step = *x.shape, 1
    while step < width:
        pairs = x.reshape(n, -1, 2, step)
        x = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2).reshape(n, width)
        step *= 2
    return x / np.sqrt(width)


def along_axes(vectors: np.ndarray, table: int) -> tuple[np.ndarray, np.ndarray]:
    """What the direction of each row has along the signed axes of the two turns of ``table``; axis i is
    2 i, its negative 2 i + 1. The fewer second axes count less, as vectors lie less close to them."""
    width = 1 << max(vectors.shape[1] - 1, 0).bit_length()
    turned = np.zeros((len(vectors), width))
    turned[:, :vectors.shape[1]] = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    signs, found = np.random.default_rng(7919 + table), []
    for axes in (width, min(width, _FINE)):
        for _ in range(3):
            turned = hadamard(turned * signs.choice([-1.0, 1.0], width))
        part = turned[:, :axes] * np.sqrt(np.log(2 * axes) / np.log(2 * width))
        found.append(np.stack((part, -part), axis=2).reshape(len(vectors), 2 * axes))
    return found[0], found[1]


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors).astype(np.float64)


def _slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of one vector size, at most ``_ROWS`` at a time."""
    for batch in batches:
        for _, part in batch.groupby("dims"):
            for at in range(0, len(part), _ROWS):
                yield part.iloc[at:at + _ROWS]


def _file(tables: int):
    """The bucket of each vector in every table."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in _slices(batches):
            vectors, own = _matrix(part["vector"]), []
            for table in range(tables):
                first, second = along_axes(vectors, table)
                own.append(first.argmax(axis=1) * _SIDES + second.argmax(axis=1))
            yield part.assign(buckets=list(np.stack(own, axis=1)))
    return run


def _needed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The greatest reach at which a query still finds a given neighbour in some table."""
    for part in _slices(batches):
        vectors, buckets = _matrix(part["vector"]), np.stack(part["buckets"])
        row, best = np.arange(len(part)), np.full(len(part), -np.inf)
        for table in range(buckets.shape[1]):
            first, second = along_axes(vectors, table)
            axis, fine = np.divmod(buckets[:, table], _SIDES)
            best = np.maximum(best, first[row, axis] + second[row, fine])
        yield pd.DataFrame({"dims": part["dims"], "needed": best})


def _route(tables: int, packs: int):
    """The packs of buckets, table by table, that hold a bucket within a query's reach."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in _slices(batches):
            vectors, reach, near = _matrix(part["vector"]), part["reach"].to_numpy(), []
            for table in range(tables):
                first, second = along_axes(vectors, table)
                best = np.full((len(part), packs), -np.inf)
                for pack in range(min(packs, first.shape[1])):
                    best[:, pack] = first[:, pack::packs].max(axis=1) + second.max(axis=1)
                near.append((best >= reach[:, None]) & (best > -np.inf))
            yield part.assign(places=[np.flatnonzero(row) for row in np.concatenate(near, axis=1)])
    return run


def _best(k: int):
    """The best ``k`` points of one cell for each of its queries."""
    def run(key: tuple, points: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(points) and len(queries):
            points = points.sort_values("bucket", kind="stable")
            ids, x = points["vec_id"].to_numpy(), _matrix(points["vector"])
            buckets, starts = np.unique(points["bucket"].to_numpy(), return_index=True)
            ends = [*starts[1:], len(x)]
            for at in range(0, len(queries), _ROWS):
                part = queries.iloc[at:at + _ROWS]
                asked, q = part["vec_id"].to_numpy(), _matrix(part["vector"])
                first, second = along_axes(q, int(key[1]))
                axis, fine = np.divmod(buckets, _SIDES)
                within = first.T[axis] + second.T[fine] >= part["reach"].to_numpy()
                rough = np.full((len(q), len(x)), -np.inf)
                for who, a, b in zip(within, starts, ends):
                    who = np.flatnonzero(who)
                    rough[who, a:b] = q[who] @ x[a:b].T
                rough[asked[:, None] == ids[None, :]] = -np.inf
                for i, row in enumerate(rough):
                    near = np.flatnonzero(row > -np.inf)
                    if len(near) > k:
                        row = row[near]
                        near = near[row >= np.partition(row, -k)[-k] - 1e-9]
                    # Summed row by row, equal vectors get equal scores and ties go to the smaller id.
                    score = (x[near] * q[i]).sum(axis=1)
                    keep = np.lexsort((ids[near], -score))[:k]
                    found.append((np.full(len(keep), asked[i]), ids[near][keep], score[keep]))
        return pd.DataFrame({c: np.concatenate([f[j] for f in found]) for j, c in enumerate(("query_id", "vec_id", "score"))})
    return run


def usable(vector: Column) -> Column:
    """A vector with a direction: not null, without null or non-finite parts, not all zero."""
    sound = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))))
    return vector.isNotNull() & (F.size(vector) > 0) & F.coalesce(sound, F.lit(False)) & F.exists(vector, lambda v: v != 0)


def _search(filed: DataFrame, queries: DataFrame, k: int, tables: int, packs: int, block: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the best ``k`` of ``filed`` within the reach of each query."""
    # Of equal vectors only the k + 1 smallest ids can be among the nearest of any query.
    alike = Window.partitionBy("vector").orderBy("vec_id")
    points = filed.withColumn("n", F.row_number().over(alike)).where(F.col("n") <= k + 1) \
        .select("vec_id", "dims", "vector", F.posexplode(F.slice("buckets", 1, tables)).alias("table", "bucket"), F.lit(0.0).alias("reach")) \
        .withColumn("pack", F.floor(F.col("bucket") / _SIDES).cast("int") % packs)
    kind = dict(queries.dtypes)["vector"]
    sent = queries.select("vec_id", "dims", "vector", "reach") \
        .mapInPandas(_route(tables, packs), f"vec_id long, dims int, vector {kind}, reach double, places array<int>") \
        .withColumn("place", F.explode("places")) \
        .select("vec_id", "dims", "vector", "reach", F.floor(F.col("place") / packs).cast("int").alias("table"),
                (F.col("place") % packs).alias("pack"), F.lit(0).alias("bucket"))
    key = ["dims", "table", "pack"]
    held = points.groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / F.lit(block)).cast("int").alias("point_blocks"))
    asked = sent.groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / F.lit(block)).cast("int").alias("query_blocks"))
    blocks = F.broadcast(held.join(asked, key))  # at most tables * packs rows for each vector size

    def cells(side: DataFrame, mine: str, other: str) -> DataFrame:
        return side.join(blocks, key).withColumn(mine[:-1], F.pmod(F.xxhash64("vec_id"), F.col(mine)).cast("int")) \
            .withColumn(other[:-1], F.explode(F.sequence(F.lit(0), F.col(other) - 1))) \
            .select(*[F.col(c).alias(c) for c in (*key, "point_block", "query_block", "vec_id", "vector", "bucket", "reach")])

    cell = [*key, "point_block", "query_block"]
    found = cells(points, "point_blocks", "query_blocks").groupBy(*cell) \
        .cogroup(cells(sent, "query_blocks", "point_blocks").groupBy(*cell)) \
        .applyInPandas(_best(k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, tables: int = 8, recall: float = 0.95, sample: int = 100,
                    packs: int = 4, block: int = 16384, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): for each row of ``vectors`` where ``is_query`` holds, the
    ``k`` other vectors found with the largest inner product, ties to the smaller id.

    Vectors that are null, all zero or hold a null or non-finite part neither ask nor answer,
    nor do rows with a null id; vectors of different sizes do not meet. Rows repeating an id with
    the same vector count once. Fewer than ``k`` rows come back only when fewer were found.
    ``recall`` is the share of true neighbours to find. It is held on ``sample`` queries of each vector
    size, which are compared with every vector. More ``tables`` mean fewer vectors compared but more
    copies of each. The buckets of a table are dealt to ``packs`` cells, and ``block`` bounds both sides of
    one cell. Each cell returns up to ``k`` rows for each of its queries.
    """
    # Single-precision vectors stay so between tasks, which halves the shuffle; all sums are in double precision.
    stored = "array<float>" if vectors.select(vector_column).dtypes[0][1] == "array<float>" else "array<double>"
    own = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast(stored).alias("vector"),
                         F.coalesce(is_query, F.lit(False)).alias("is_query")) \
        .where(F.col("vec_id").isNotNull() & usable(F.col("vector"))).withColumn("dims", F.size("vector")) \
        .dropDuplicates(["vec_id", "vector"])
    filed = written(own.mapInPandas(_file(tables), f"vec_id long, vector {stored}, is_query boolean, "
                                  "dims int, buckets array<int>"), "buckets")
    queries = filed.where("is_query").select("vec_id", "dims", "vector")

    drawn = Window.partitionBy("dims").orderBy(F.xxhash64("vec_id"), "vec_id")
    tried = queries.withColumn("n", F.row_number().over(drawn)).where(F.col("n") <= sample) \
        .select("vec_id", "dims", "vector", F.lit(float("-inf")).alias("reach"))
    nearest = _search(filed, tried, k, 1, packs, block).select("query_id", "vec_id")
    pairs = nearest.join(filed.select("vec_id", "dims", "buckets"), "vec_id") \
        .join(tried.select(F.col("vec_id").alias("query_id"), "dims", "vector"), ["query_id", "dims"])
    reaches = pairs.select("dims", "vector", "buckets").mapInPandas(_needed, "dims int, needed double") \
        .groupBy("dims").agg(F.percentile("needed", F.lit(1 - recall)).alias("reach"))
    reaches = written(reaches, "reaches")
    asking = queries.join(reaches, "dims", "left").withColumn("reach", F.coalesce("reach", F.lit(float("-inf"))))
    return _search(filed, asking, k, tables, packs, block)
