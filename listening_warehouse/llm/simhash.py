"""Near-duplicate texts by SimHash, joined through the binary trie of their fingerprints.

1. A text's fingerprint has a bit set where more than half of the hashes of its word shingles
   have it set, so texts that share most shingles differ in few bits.
2. Equal fingerprints go on as one. The 64 bits are cut into two more blocks than bits may differ,
   so two fingerprints within the limit agree in some pair of blocks: each pair of blocks deals the
   fingerprints to groups, which tasks search on their own.
3. A task walks the trie of a group's fingerprints with itself: it goes down node pair by node pair,
   counts the bits in which the two paths differ, and leaves a pair once they exceed the limit or once
   all below it is linked already. It returns a link to its component's first member for each
   fingerprint, never all pairs.
4. Connected components of these links give the classes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.shipping import ship_by_value
from ..session import written
from .components import connected_components

ship_by_value(__name__)

BITS = 64
SEED = 42
# Shingles hashed, and node pairs walked, at a time.
_PASS = 1 << 16
_PAIRS = 1 << 17


def fingerprint(text: bytes, words: int) -> int:
    """The SimHash of all runs of ``words`` words, A-Z lower-cased; 0 without words. A shorter text
    is one run."""
    parts = text.lower().split()
    if not parts:
        return 0
    size = min(words, len(parts))
    joined = b" ".join(parts)
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    ends = np.cumsum(lengths + 1) - 1
    starts, ends = (ends - lengths)[:len(parts) - size + 1], ends[size - 1:]
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), _PASS):
        hashes = [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[at:at + _PASS].tolist(), ends[at:at + _PASS].tolist())]
        votes += np.unpackbits(np.array(hashes, np.uint64).view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(starts)).view(np.uint64)[0])


def _fingerprints(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                found = np.array([fingerprint(t or b"", words) for t in part.column("_text").to_pylist()], np.uint64)
                yield pa.RecordBatch.from_pydict({"id": part.column("id"), "code": found.view(np.int64)})
    return run


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give ``a[i]`` and ``b[i]`` one root each, the smallest member of what they belong to."""
    while True:
        high, low = np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
        apart = high != low
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root[:] = root[root]


def linked_codes(codes: np.ndarray, bounds: np.ndarray, budget: int) -> np.ndarray:
    """For each code the first one it is linked with, directly or over others of its group.

    Group ``i`` is ``codes[bounds[i]:bounds[i + 1]]``, sorted and without repeats. A trie node is a
    range of codes that agree in all bits above its level."""
    root = np.arange(len(codes))
    first, last = bounds[:-1], bounds[1:]
    # Node pairs to walk: the bit to look at, both ranges and the differing bits so far.
    stack = [(BITS - 1, first, last, first, last, np.zeros(len(first), np.int64))]
    ones: dict[int, np.ndarray] = {}
    while stack:
        bit, a, b, c, d, differ = stack.pop()
        if len(a) > _PAIRS:
            half = len(a) // 2
            stack += [(bit, *(x[part] for x in (a, b, c, d, differ))) for part in (slice(half, None), slice(half))]
            continue
        # What one component holds already needs no further look.
        turns = np.concatenate(([0], np.cumsum(root[1:] != root[:-1])))
        open_ = (turns[a] != turns[b - 1]) | (turns[c] != turns[d - 1]) | (root[a] != root[c])
        single = open_ & (b - a == 1) & (d - c == 1)
        i, j = a[single], c[single]
        near = np.bitwise_count(codes[i] ^ codes[j]) <= budget
        _unite(root, i[near], j[near])
        a, b, c, d, differ = (x[open_ & ~single] for x in (a, b, c, d, differ))
        if not len(a):
            continue
        if bit not in ones:
            ones[bit] = np.concatenate(([0], np.cumsum((codes >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)))
        left, right = b - (ones[bit][b] - ones[bit][a]), d - (ones[bit][d] - ones[bit][c])
        parts = ((a, left, c, right, differ), (left, b, right, d, differ), (a, left, right, d, differ + 1), (left, b, c, right, differ + 1))
        below = [np.concatenate(x) for x in zip(*parts)]
        # A node paired with itself has the mixed pair of its children once.
        keep = (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= budget)
        keep[-len(a):] &= a != c
        if keep.any():
            stack.append((bit - 1, *(x[keep] for x in below)))
    return root


def _links(budget: int):
    def run(cell: pa.Table) -> pa.Table:
        group, code = (cell.column(name).to_numpy() for name in ("group", "code"))
        code = code.view(np.uint64)
        order = np.lexsort((code, group))
        group, code = group[order], code[order]
        new = np.concatenate(([True], group[1:] != group[:-1]))
        root = linked_codes(code, np.append(np.flatnonzero(new), len(code)), budget)
        apart = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"src": code[apart].view(np.int64), "dst": code[root[apart]].view(np.int64)})
    return run


def _shared_blocks(code: Column, budget: int) -> Column:
    """One group for each pair of the ``budget + 2`` blocks of bits: codes in one group agree there."""
    edges = np.linspace(0, BITS, budget + 3).astype(int)
    blocks = [sum(1 << int(bit) for bit in range(a, b)) for a, b in zip(edges[:-1], edges[1:])]
    masks = [(x | y) - (1 << BITS if (x | y) >> (BITS - 1) else 0) for x, y in combinations(blocks, 2)]
    return F.array(*[F.xxhash64(F.lit(i), code.bitwiseAND(F.lit(mask))) for i, mask in enumerate(masks)])


def simhash_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 4,
                       budget: int = 4, block: int = 100_000) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Texts are linked if their fingerprints (16 hex digits here) differ in at most ``budget`` bits;
    component_id is the smallest id reachable over links. ``block`` bounds the fingerprints of one group
    that a task takes; parts of a larger group meet pair by pair.

    Null, empty and blank texts have fingerprint zero and are linked like any other. Rows with a null
    id are linked too, but name a component only as null, if it has no other id. Repeated rows stay,
    and other columns are ignored.
    """
    own = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("binary").alias("_text"))
    marked = written(own.mapInArrow(_fingerprints(words), "id long, code long"), "fingerprints")
    codes = written(marked.groupBy("code").agg(F.min("id").alias("least")), "codes")
    keyed = codes.select("code", F.explode(_shared_blocks(F.col("code"), budget)).alias("group"))
    shared = written(keyed.groupBy("group").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "groups")
    shelves = int((shared.agg(F.sum("n")).first()[0] or 0) // block) + 1
    dealt = keyed.join(shared.withColumn("parts", F.ceil(F.col("n") / F.lit(block)).cast("int")), "group")
    part = F.pmod(F.xxhash64("code", F.lit(1)), F.col("parts")).cast("int")
    small = dealt.where("parts = 1").select(F.pmod(F.col("group"), F.lit(shelves)).alias("cell"), "group", "code")
    meets = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    large = dealt.where("parts > 1").withColumn("part", part).withColumn("other", meets).select(
        F.xxhash64("group", F.least("part", "other"), F.greatest("part", "other")).alias("cell"), "group", "code")
    links = small.unionByName(large).groupBy("cell").applyInArrow(_links(budget), "src long, dst long")
    roots = connected_components(links).withColumnRenamed("node", "code")
    classes = written(codes.join(roots, "code", "left").select("code", "least", F.coalesce("root", "code").alias("root")), "classes")
    least = written(classes.groupBy("root").agg(F.min("least").alias("component_id")), "components")
    named = written(classes.join(least, "root").select("code", "component_id"), "named")
    return marked.join(named, "code").select(
        F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id")
