"""Page paths and listener ranges against plain Python over the same events."""

import itertools
from collections import Counter

import pytest

from listening_warehouse import jobs
from listening_warehouse.sources import tables


def contained(pages):
    """All sequences of one to four pages that a session holds in order, tried one by one."""
    return {c for n in range(1, 5) for c in itertools.combinations(pages, n)}


def steps(rows):
    """The pages of one session up to its first cancellation, without repeats side by side."""
    pages, cancelled = [], False
    for _, _, page in sorted(rows):
        cancelled = page == "Cancellation Confirmation"
        if cancelled:
            break
        if page != "Cancel" and page != (pages[-1] if pages else None):
            pages.append(page)
    return pages, cancelled


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_page_paths_equal_a_search_of_every_session(spark, data_root, dataset):
    data_dir = f"{data_root}/{dataset}"
    sessions = {}
    for r in tables.listen_events(spark, data_dir).where("userId IS NOT NULL AND ts IS NOT NULL").select("userId", "sessionId", "ts", "itemInSession", "page").collect():
        sessions.setdefault(r[:2], set()).add(tuple(r[2:]))
    counts, totals = {True: Counter(), False: Counter()}, Counter()
    for rows in sessions.values():
        pages, cancelled = steps(rows)
        totals[cancelled] += 1
        # Long sessions have too many combinations to try.
        found = {()}
        for page in pages:
            found |= {(*p, page) for p in found if len(p) < 4}
        if len(pages) < 12:
            assert found - {()} == contained(pages)
        counts[cancelled].update(found)
    want = sorted((" > ".join(p), n, n / totals[True], counts[False][p] / totals[False] if totals[False] else None)
                  for p, n in counts[True].items() if len(p) > 1 and 10 * n >= totals[True])
    got = jobs.page_paths_before_cancelling(spark, data_dir)
    assert got.columns == ["path", "cancelled_sessions", "cancelled_share", "other_share"]
    rows = sorted(tuple(r) for r in got.collect())
    assert [r[:2] for r in rows] == [w[:2] for w in want]
    for row, right in zip(rows, want):
        assert row[2:] == pytest.approx(right[2:])


def test_date_ranges_are_close_to_exact_counts(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    active = {}
    for r in tables.listen_events(spark, data_dir).where("userId IS NOT NULL AND ts IS NOT NULL").selectExpr("ts div 86400000 AS day", "userId").distinct().collect():
        active.setdefault(r.day, set()).add(r.userId)
    days = sorted(active)
    got = {((r.from_date.toordinal() - 719163), (r.to_date.toordinal() - 719163)): r for r in jobs.listeners_by_date_range(spark, data_dir).collect()}
    assert len(got) == len(days) * (len(days) + 1) // 2
    before = set()
    for i, first in enumerate(days):
        inside = set()
        for last in days[i:]:
            inside |= active[last]
            row, seen = got[first, last], len(before | inside)
            assert abs(row.listeners_est - len(inside)) <= 0.05 * len(inside)
            assert abs(row.returned_est - len(inside & before)) <= 0.05 * seen
            assert abs(row.left_est - len(before - inside)) <= 0.05 * seen
        before |= active[first]
