"""Best items for each user, against every score; the factors are made up for the test."""

import numpy as np
from pyspark.sql import functions as F

from listening_warehouse.operators.best_matches import best_matches, blocks_to_meet

FACTORS = "id int, features array<float>"


def _factors(spark, vectors):
    return spark.createDataFrame([(i * 3, v.tolist()) for i, v in enumerate(vectors)], FACTORS)


def test_best_matches_equal_a_full_comparison(spark):
    rng = np.random.default_rng(3)
    users = rng.normal(size=(90, 4)).astype(np.float32)
    items = (rng.normal(size=(700, 4)) * rng.uniform(0.2, 1, (700, 1))).astype(np.float32)
    users[0] = 0
    got = best_matches(_factors(spark, users), _factors(spark, items), 5, block=64).orderBy("id", "rank").collect()
    assert [(r["id"], r["rank"]) for r in got] == [(i * 3, n) for i in range(90) for n in range(1, 6)]
    expected = np.sort(users @ items.T, axis=1)[:, :-6:-1]
    assert np.allclose(np.array([r["score"] for r in got]).reshape(90, 5), expected, atol=1e-5)
    assert all(np.isclose(users[r["id"] // 3] @ items[r["item"] // 3], r["score"], atol=1e-5) for r in got)


def test_fewer_items_than_asked_for_are_all_returned(spark):
    got = best_matches(_factors(spark, np.eye(3)), _factors(spark, -np.eye(3)[:2]), 5)
    assert got.groupBy("id").count().where("count = 2").count() == 3


def test_users_skip_blocks_whose_items_are_too_short(spark):
    users = _factors(spark, np.eye(2)).withColumn("length", F.lit(1.0))
    found = spark.createDataFrame([(0, 1, 0.9), (0, 2, 0.5), (3, 1, 0.3), (3, 2, 0.2)], "id int, item int, score float")
    blocks = spark.createDataFrame([(1, 0.4), (2, 0.1)], "block int, longest double")
    assert [r["id"] for r in blocks_to_meet(users, found, blocks, 2).collect()] == [3]


def test_equal_items_are_ranked_by_id_wherever_they_stand(spark):
    vector = np.random.default_rng(8).normal(size=16).astype(np.float32)
    items = _factors(spark, [vector] * 50)
    for rows in (items, items.orderBy(F.rand(4))):
        got = best_matches(_factors(spark, [vector]), rows, 3).orderBy("rank").collect()
        assert [r["item"] for r in got] == [147, 144, 141]
