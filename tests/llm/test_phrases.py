"""Phrase counts and scores against a plain count of all phrases."""

import random
import re
from collections import Counter

import pytest

from listening_warehouse.llm import phrases
from listening_warehouse.llm.phrases import collocations


def scored(rows, least, percent, first):
    counts, totals = {}, Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        seen = counts.setdefault(lang, Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            seen.update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    found = []
    for lang, seen in counts.items():
        kept = []
        for p, a in seen.items():
            if len(p) < 2 or a < least:
                continue
            if any(len(q) > len(p) and b >= least and 100 * b >= percent * a and p in (q[:2], q[1:]) for q, b in seen.items()):
                continue
            score, _, l, r = min((10 ** 6 * a * a // (seen[p[:k]] * seen[p[k:]]), k, seen[p[:k]], seen[p[k:]]) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), l, r))
        found += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -score) for i, (score, a, p, l, r) in enumerate(sorted(kept)[:first])]
    return sorted(found)


@pytest.mark.parametrize("bits,cut", [(64, 1 << 20), (9, 1 << 20), (64, 200)])
def test_collocations_match_a_plain_count(spark, monkeypatch, bits, cut):
    """Short fingerprints collide; small slices cut the texts."""
    monkeypatch.setattr(phrases, "_SLICE_BYTES", cut)
    rnd = random.Random(9)
    words = ["New", "york", "city", "É", "é", "a", "b", "the", "of", "x y", "New york", "new  York\tcity"]
    rows = [(i, "".join(rnd.choice(words) + rnd.choice((" ", " ", " ", "\t", ", ", ".", "\n", "! ")) for _ in range(rnd.randrange(120))), rnd.choice(("en", "fr", None)))
            for i in range(80)]
    rows += [(200, None, "en"), (201, "", None), (202, "  ", "de"), (None, rows[0][1], "en"), rows[1], rows[1]]
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, lang string, n int").repartition(4)
    got = collocations(df, first=7, least=4, percent=50, bits=bits)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in got.collect()) == scored(rows, 4, 50, 7)
    assert collocations(df.limit(0)).count() == 0
