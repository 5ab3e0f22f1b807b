"""Suffix arrays by induced sorting, one numpy step per bucket instead of one per suffix.

Suffixes are classified as S (smaller than the next one) or L. Leftmost S suffixes are sorted
through the names of the substrings between them; all others follow from their order in two
linear sweeps over the byte buckets (Nong, Zhang and Chan, "Two Efficient Algorithms for Linear
Time Suffix Array Construction", 2011). Within a bucket a sweep places whole waves of suffixes at
once. Names are refined by doubling, which stops as soon as all are distinct.
"""

from __future__ import annotations

import numpy as np

from ..functions.shipping import ship_by_value

ship_by_value(__name__)


def _is_small(text: np.ndarray) -> np.ndarray:
    """True for S suffixes. The end of the text sorts before every byte, so the last is L."""
    n = len(text)
    step = np.zeros(n, np.int8)
    step[:-1] = np.sign(text[1:].astype(np.int16) - text[:-1])
    step[-1] = -1
    known = np.where(step != 0, np.arange(n), n)
    return step[np.minimum.accumulate(known[::-1])[::-1]] > 0


def _place(target: np.ndarray, edge: np.ndarray, byte: np.ndarray, where: np.ndarray, down: bool) -> None:
    """Append positions ``where``, in order, to the buckets of their ``byte``."""
    order = np.argsort(byte, kind="stable")
    byte, where = byte[order], where[order]
    count = np.bincount(byte, minlength=256)
    rank = np.arange(len(byte)) - (np.cumsum(count) - count)[byte]
    target[edge[byte] - 1 - rank if down else edge[byte] + rank] = where
    edge += -count if down else count


def _induce(text: np.ndarray, small: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost S suffixes in order."""
    n = len(text)
    size = np.bincount(text, minlength=256)
    tail = np.cumsum(size)
    head = tail - size
    result = np.full(n, -1, np.int64)
    groups = np.split(leftmost, np.cumsum(np.bincount(text[leftmost], minlength=256))[:-1])

    def before(wave: np.ndarray, kind: bool) -> np.ndarray:
        previous = wave[wave > 0] - 1
        return previous[small[previous] == kind]

    edge = head.copy()
    _place(result, edge, text[n - 1:], np.array([n - 1]), False)  # the end of the text comes first
    for c in np.flatnonzero(size):
        done = head[c]
        while done < edge[c]:
            wave = result[done:edge[c]]
            done = edge[c]
            found = before(wave, False)
            _place(result, edge, text[found], found, False)
        found = before(groups[c], False)
        _place(result, edge, text[found], found, False)
    large_end, edge = edge, tail.copy()
    for c in np.flatnonzero(size)[::-1]:
        done = tail[c]
        while done > edge[c]:
            wave = result[edge[c]:done][::-1]
            done = edge[c]
            found = before(wave, True)
            _place(result, edge, text[found], found, True)
        found = before(result[head[c]:large_end[c]][::-1], True)
        _place(result, edge, text[found], found, True)
    return result


def _same_substring(text: np.ndarray, a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    same = size_a == size_b
    live, at = np.flatnonzero(same), 0
    while len(live):
        equal = text[a[live] + at] == text[b[live] + at]
        same[live[~equal]] = False
        at += 1
        live = live[equal & (size_a[live] > at)]
    return same


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of ``text`` (uint8) in order."""
    n = len(text)
    if n < 2:
        return np.arange(n)
    small = _is_small(text)
    starts = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    if len(starts) == 0:
        return _induce(text, small, starts)
    # Sorted by first byte only, the leftmost S suffixes still induce the order of the substrings.
    rough = _induce(text, small, starts[np.argsort(text[starts], kind="stable")])
    chosen = np.zeros(n, bool)
    chosen[starts] = True
    ordered = rough[chosen[rough]]
    size = np.zeros(n, np.int64)
    size[starts] = np.minimum(np.append(starts[1:], n - 1) + 1, n) - starts
    fresh = np.ones(len(ordered), bool)
    fresh[1:] = ~_same_substring(text, ordered[1:], ordered[:-1], size[ordered[1:]], size[ordered[:-1]])
    # The substring that meets the end of the text equals no other.
    last = np.flatnonzero(ordered == starts[-1])[0]
    fresh[last] = True
    if last + 1 < len(fresh):
        fresh[last + 1] = True
    name = np.zeros(n, np.int64)
    name[ordered] = np.cumsum(fresh)
    names, step = name[starts], 1
    while names.max() < len(names):
        following = np.zeros(len(names), np.int64)
        following[:-step] = names[step:]
        key = names * (len(names) + 1) + following
        order = np.argsort(key, kind="stable")
        ranked = np.cumsum(np.concatenate(([True], key[order[1:]] != key[order[:-1]])))
        names = np.empty_like(names)
        names[order] = ranked
        step *= 2
    return _induce(text, small, starts[np.argsort(names)])


def common_prefixes(text: np.ndarray, a: np.ndarray, b: np.ndarray, limit: int) -> np.ndarray:
    """The length of the prefix that the suffixes from ``a[i]`` and ``b[i]`` share, counted up to ``limit``."""
    shared = np.zeros(len(a), np.int64)
    # Eight bytes at a time; those beyond the end differ from all others and from each other.
    eight = np.lib.stride_tricks.sliding_window_view(np.concatenate((text, np.zeros(8, np.uint8))), 8)
    room = len(text) - np.maximum(a, b)
    live, at = np.arange(len(a)), 0
    while len(live) and at < limit:
        differs = eight[a[live] + at] != eight[b[live] + at]
        ends = differs.any(axis=1) | (room[live] < at + 8)
        shared[live] = at + np.where(differs.any(axis=1), differs.argmax(axis=1), 8)
        live, at = live[~ends], at + 8
    return np.minimum(np.minimum(shared, room), limit)


def repeated_starts(text: np.ndarray, length: int) -> np.ndarray:
    """True for each position whose next ``length`` bytes also start at another position."""
    found = np.zeros(len(text), bool)
    if len(text) <= length:
        return found
    order = suffix_array(text)
    a, b = order[1:], order[:-1]
    near = np.maximum(a, b) + length <= len(text)
    a, b = a[near], b[near]
    # Neighbours that differ near the end of the stretch need no common prefix.
    for back in (1, length // 2, length):
        equal = text[a + length - back] == text[b + length - back]
        a, b = a[equal], b[equal]
    long = common_prefixes(text, a, b, length) == length
    found[a[long]] = True
    found[b[long]] = True
    return found
