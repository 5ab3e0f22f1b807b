"""SimHash classes and conversation repair against brute force."""

import hashlib
import itertools
import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from listening_warehouse.llm.conversation_repair import repair_conversations, repair_report
from listening_warehouse.llm.simhash import linked_codes, simhash_duplicates


def components(ids, links):
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def bits_of(text, words):
    parts = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(parts[i:i + words]) for i in range(max(len(parts) - words + 1, 1))] if parts else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_links_match_all_pairs(spark):
    rnd = random.Random(8)
    base = [f"w{rnd.randrange(500)}" for _ in range(150)]
    texts = []
    for _ in range(120):
        words = list(base)
        for _ in range(rnd.randrange(10)):
            words[rnd.randrange(len(words))] = f"z{rnd.randrange(10_000)}"
        texts.append(" ".join(words))
    texts += ["One two", "one\x0b TWO", "", None, " \n", "one two three four", "ÉCOLE", "école", "tab\tand\rreturn"]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(0, texts[0], "x"), (None, "alone here", "x"), (None, "one two", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, code string")
    codes = [bits_of(t, 4) for t in texts]
    want = components(range(len(texts)), [(i, j) for i, a in enumerate(codes) for j in range(i) if (a ^ codes[j]).bit_count() <= 4])
    for block in (100_000, 7):  # small blocks make parts of one group meet
        got = simhash_duplicates(df, block=block).collect()
        assert len(got) == len(rows)
        assert {(r.doc_id, r.fingerprint, r.component_id) for r in got if r.doc_id is not None} == \
            {(i, f"{code:016x}", want[i]) for i, code in enumerate(codes)}
        assert {r.component_id for r in got if r.doc_id is None} == {None, want[120]}
    assert simhash_duplicates(df.limit(0)).count() == 0


def test_trie_join_of_dense_and_sparse_groups():
    rng = np.random.default_rng(3)
    for bits in (6, 12, 64):
        groups = [np.unique(rng.integers(0, 1 << bits, size, dtype=np.uint64)) for size in (1, 60, 90)]
        codes = np.concatenate(groups)
        bounds = np.cumsum([0] + [len(g) for g in groups])
        got = linked_codes(codes, bounds, 2)
        for a, b in zip(bounds[:-1], bounds[1:]):
            links = [(i, j) for i in range(a, b) for j in range(a, i) if (int(codes[i]) ^ int(codes[j])).bit_count() <= 2]
            want = components(range(a, b), links)
            assert [int(r) for r in got[a:b]] == [want[i] for i in range(a, b)]


def cheapest(turns):
    """All edit lists with up to three inserts, tried one by one."""
    faults, seen = [], set()
    for role, text in turns:
        ink = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not ink else "duplicate" if (role, text) in seen else "truncated" if ink[-1] not in ".!?" else None)
        seen.add((role, text))
    choices = []
    for (role, text), fault in zip(turns, faults):
        options = [("D", 2, None)]
        if fault not in ("blank", "duplicate"):
            cut = 5 * (fault == "truncated")
            options += [("K", cut, (role, text))] + [("R", 1 + cut, (r, text)) for r in ("user", "assistant") if r != role]
        choices.append(options)
    best = None
    inserts = [i for n in range(3) for i in itertools.product([("I", 5, ("user", "")), ("I", 5, ("assistant", ""))], repeat=n)]
    for picked in itertools.product(*choices):
        for gaps in itertools.product(inserts, repeat=len(turns) + 1):
            if sum(map(len, gaps)) > 3:
                continue
            edits = [e for gap, own in zip(gaps, [*[[p] for p in picked], []]) for e in (*gap, *own)]
            kept = [e[2] for e in edits if e[2]]
            if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in kept)):
                found = (sum(e[1] for e in edits), "".join(e[0] for e in edits), "\n".join(f"{r}:{t}" for r, t in kept))
                best = min(best or found, found)
    return faults, best


def test_repairs_are_the_cheapest(spark):
    rnd = random.Random(5)
    # Made-up turns: sound, cut off, blank, repeated and with odd roles.
    talks = {c: [(rnd.choice(("user", "user", "assistant", "assistant", "system", "tool")), rnd.choice(("Yes.", "No!", "and then", " \x0b", "", "Why? \n")))
                 for _ in range(rnd.randrange(1, 4))] for c in range(40)}
    talks[None] = [("user", "Hi."), ("assistant", "Hi.")]
    rows = [(c, None if i == 0 and c in (3, 4) else 2 * i, r, t, 1) for c, talk in talks.items() for i, (r, t) in enumerate(talk)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault int").repartition(5)
    got = {r.conv_id: r for r in repair_report(df, df.select("conv_id").unionByName(spark.createDataFrame([(99,)], "conv_id long"))).collect()}
    turns = {}
    for r in repair_conversations(df).orderBy("place").collect():
        turns.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    for c, talk in talks.items():
        faults, (cost, audit, text) = cheapest(talk)
        assert (got[c].cost, got[c].audit) == (cost, audit), talk
        assert got[c].repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert "\n".join(turns.get(c, [])) == text
        assert [got[c].blank, got[c].duplicate, got[c].truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        pairs = [a[0][0] + b[0][0] for a, b in zip(talk, talk[1:])]
        assert got[c].illegal == sum(p not in ("su", "ua", "au") for p in pairs)
        assert got[c].gaps == max(len(talk) - 1 - (c in (3, 4)), 0)
    assert tuple(got[99]) == (99, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert repair_report(df.limit(0)).count() == 0


def test_a_conversation_longer_than_a_batch_streams_through(spark):
    n = 25_000
    talk = spark.range(n).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"),
                                 F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"), F.concat("id", F.lit(".")).alias("text"))
    lost = talk.where("turn <> 12345 AND turn <> 20000")
    report = repair_report(lost).first()
    # The assistant's turn 12345 and the user's turn 20000 are missing; deleting a neighbour is cheapest.
    assert (report.gaps, report.illegal, report.cost) == (2, 2, 4)
    assert len(report.audit) == n - 2 and report.audit.count("D") == 2
