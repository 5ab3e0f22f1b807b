"""Nearest vectors, near-duplicates, components and repeated passages against brute force."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from listening_warehouse.llm.components import connected_components
from listening_warehouse.llm.near_duplicates import near_duplicates
from listening_warehouse.llm.nearest_vectors import nearest_vectors
from listening_warehouse.llm.repeated_passages import remove_repeated_passages
from listening_warehouse.llm.suffix_array import common_prefixes, suffix_array


def brute_components(ids, links):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(root[a], root[b])
            changed |= root[a] != least or root[b] != least
            root[a] = root[b] = least
    return root


def test_components_of_chains_rings_and_null_links(spark):
    links = [(i, i + 1) for i in range(1, 20)] + [(40, 30), (30, 50), (50, 40), (7, 7), (60, 61), (61, 60)]
    rows = spark.createDataFrame([*links, (None, 3)], "src long, dst long")
    nodes = {n for link in links for n in link}
    assert {r.node: r.root for r in connected_components(rows).collect()} == brute_components(nodes, links)


def test_nearest_vectors_with_ties_odd_rows_and_a_clashing_column(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(120, 16))
    vectors[40:60] = vectors[40]  # equal vectors tie
    rows = [(i, [float(x) for x in v], "x") for i, v in enumerate(vectors)]
    rows += [(500, None, "x"), (501, [0.0] * 16, "x"), (502, [float("nan")] * 16, "x"), (503, [None] * 16, "x"), (None, rows[0][1], "x"), rows[3]]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    got = nearest_vectors(df, F.col("vec_id") % 20 == 0, k=20).collect()
    hits = 0
    for q in range(0, 120, 20):
        mine = sorted((r.rank, r.vec_id) for r in got if r.query_id == q)
        score = (vectors * vectors[q]).sum(axis=1)
        best = [int(i) for i in np.lexsort((np.arange(120), -score)) if i != q][:20]
        hits += len(set(best) & {v for _, v in mine})
        assert [rank for rank, _ in mine] == list(range(1, 21))
    assert hits / 120 > 0.9
    assert {r.query_id for r in got} == set(range(0, 120, 20))
    assert nearest_vectors(df.limit(0), F.lit(True)).count() == 0


def test_nearest_vectors_of_different_lengths(spark):
    rng = np.random.default_rng(6)
    unit = rng.normal(size=(1000, 64))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    outlier = np.ones(1000)
    outlier[7] = 10
    for lengths in (outlier, np.exp(0.3 * rng.normal(size=1000))):
        vectors = unit * lengths[:, None]
        df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
        got = {}
        for r in nearest_vectors(df, F.col("vec_id") % 20 == 0).collect():
            got.setdefault(r.query_id, set()).add(r.vec_id)
        hits = 0
        for q in range(0, 1000, 20):
            order = [int(i) for i in np.argsort(-(vectors @ vectors[q])) if i != q]
            hits += len(got[q] & set(order[:20]))
            assert len(got[q]) == 20
        assert hits / (50 * 20) > 0.9, hits


def test_near_duplicates_match_all_pairs(spark):
    rnd = random.Random(2)
    base = [rnd.choice("abcdefghijklmnop") + str(rnd.randrange(40)) for _ in range(120)]
    texts = []
    for _ in range(150):
        words = list(base)
        for _ in range(rnd.randrange(12)):
            words[rnd.randrange(len(words))] = "z" + str(rnd.randrange(10_000))
        texts.append(" ".join(words))
    texts += ["One two", "one  TWO", "one", "", None, " \t\n", "one", "ÉCOLE x y", "école x y"]
    df = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)] + [(None, "one", "en")], "doc_id long, text string, kept string")
    # A small block makes the group meet in many cells.
    got = {r.doc_id: r for r in near_duplicates(df, words=2, percent=80, block=2_000).collect()}

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i:i + 2]) for i in range(max(len(words) - 1, 1))} if words else set()
    sets = [shingles(t) for t in texts]
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and 100 * len(a & b) >= 80 * len(a | b)]
    want = brute_components(range(len(texts)), links)
    assert {i: got[i].component_id for i in range(len(texts))} == want
    assert all(got[i].n_shingles == len(s) and got[i].kept == (want[i] == i) for i, s in enumerate(sets))
    assert got[None].component_id == 152
    assert near_duplicates(df.limit(0)).count() == 0


def test_suffix_array_sorts_repetitive_bytes():
    rng = np.random.default_rng(3)
    for _ in range(300):
        text = rng.integers(97, 97 + rng.integers(1, 5), rng.integers(1, 60)).astype(np.uint8)
        raw = text.tobytes()
        assert list(suffix_array(text)) == sorted(range(len(raw)), key=lambda i: raw[i:])


def test_common_prefixes_count_every_byte():
    rng = np.random.default_rng(7)
    text = np.tile(rng.integers(97, 99, 13), 6).astype(np.uint8)
    raw, (a, b) = text.tobytes(), rng.integers(0, len(text), (2, 400))
    a[0], b[0] = len(text) - 1, 0
    want = [next((k for k in range(30) if max(i, j) + k >= len(raw) or raw[i + k] != raw[j + k]), 30) for i, j in zip(a, b)]
    assert common_prefixes(text, a, b, 30).tolist() == want


def test_repeated_passages_match_a_scan_of_all_stretches(spark):
    rnd = random.Random(4)

    def prose(n):
        return "".join(rnd.choice("abcde é\n") for _ in range(n))
    common, length = prose(70), 40
    texts = [prose(30) + common + prose(30) for _ in range(12)] + [common[:45] + prose(20), "a" * 90, "", None, prose(10), prose(400)]
    texts.append(texts[-1])
    df = spark.createDataFrame([(i // 2, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, kept int")
    got = remove_repeated_passages(df, length=length, gram=12, shard_bytes=2_000).collect()
    raw = [(t or "").encode() for t in texts]
    seen = {}
    for t in raw:
        for i in range(len(t) - length + 1):
            seen[t[i:i + length]] = seen.get(t[i:i + length], 0) + 1
    want = []
    for t in raw:
        gone = {i + k for i in range(len(t) - length + 1) if seen[t[i:i + length]] > 1 for k in range(length)}
        want.append((len(t), len(gone), bytes(b for i, b in enumerate(t) if i not in gone)))
    assert sorted((r.n_bytes, r.n_removed, bytes(r.kept)) for r in got) == sorted(want)
