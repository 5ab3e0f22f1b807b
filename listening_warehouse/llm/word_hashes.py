"""64-bit hashes of the words of many texts at once, with numpy.

A word's hash is a polynomial over its bytes, taken from running sums, so the cost per byte
does not depend on how the text splits into words.
"""

from __future__ import annotations

import numpy as np

from ..functions.shipping import ship_by_value

ship_by_value(__name__)

# Bytes hashed in one numpy pass. Longer inputs are cut at white space.
_PASS = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_WHITE = b" \t\n\r\x0b\x0c"
_cache: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _tables(n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    if "power" not in _cache or len(_cache["power"]) < n:
        size = max(n, _PASS + 4096)
        steps = np.full(size, _BASE)
        steps[0] = 1
        back = np.full(size, _BASE_INVERSE)
        back[0] = 1
        space = np.zeros(256, bool)
        space[list(_WHITE)] = True
        _cache.update(power=np.cumprod(steps), inverse=np.cumprod(back), space=space,
                      byte=mix(np.arange(1, 257, dtype=np.uint64)))
    return _cache["byte"], _cache["power"], _cache["inverse"], _cache["space"]


def byte_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(sums, back): ``(sums[b] - sums[a]) * back[a]`` is a hash of the bytes from a to b."""
    byte, power, inverse, _ = _tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(byte[data] * power[:len(data)], out=sums[1:])
    return sums, inverse


def _hash_pass(data: np.ndarray, prefixes: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    sums, inverse = byte_sums(data)
    space = _cache["space"]
    edge = np.diff(np.concatenate(([True], space[data], [True])).astype(np.int8))
    starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    if not prefixes:
        return mix((sums[ends] - sums[starts]) * inverse[starts]), starts
    found = np.zeros((len(starts), 1 + len(prefixes)), np.uint64)
    found[:, 0] = mix((sums[ends] - sums[starts]) * inverse[starts])
    for i, size in enumerate(prefixes, 1):
        longer = ends - starts > size
        found[longer, i] = mix((sums[starts[longer] + size] - sums[starts[longer]]) * inverse[starts[longer]] + np.uint64(size))
    return found, starts


def word_hashes(texts: list[bytes], translation: bytes | None = None,
                prefixes: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, offsets): text ``i`` has the words ``hashes[offsets[i]:offsets[i + 1]]``.

    Words are runs of bytes other than space, tab, newline, return, vertical tab and form
    feed. ``translation`` is a 256-byte table applied first (see ``bytes.translate``). With
    ``prefixes`` each word has a row: its hash, then one for its first bytes of each given length,
    or 0 if the word is not longer than that.
    """
    joined = b" ".join(texts) + b" "
    if translation:
        joined = joined.translate(translation)
    data = np.frombuffer(joined, np.uint8)
    begins = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)))
    space = _tables(1)[3]
    hashes, starts, at = [], [], 0
    while at < len(data):
        end = min(at + _PASS, len(data))
        while end < len(data) and not space[data[end - 1]]:
            end += 1
        found, where = _hash_pass(data[at:end], prefixes)
        hashes.append(found)
        starts.append(where + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), begins)
