"""Near-duplicate documents by MinHash, confirmed on full shingle sets.

1. Every text becomes a set of word shingles. Many universal hash functions each keep the
   smallest value over the set; the minima are cut into bands, and texts that agree in a whole
   band are candidates. Texts with equal sets go on as one.
2. Candidates are grouped into coarse clusters (connected components of "same bucket as the
   bucket's smallest document"). Two texts above the threshold share a band, and so a cluster.
3. Inside a cluster the full sets are compared exactly. A cluster too large for one task is cut
   into blocks: first every document is compared with one block, then only those that did not
   join the cluster's main component are compared with the rest. Tasks return the links of a
   spanning forest, never all pairs.
4. Connected components of the confirmed links give the classes.

With 32 bands of 6 rows a pair of similarity exactly 0.8 shares no band with probability
6e-5, and one of 0.85 with 4e-8.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.shipping import ship_by_value
from ..session import written
from .components import connected_components
from .word_hashes import mix, word_hashes

ship_by_value(__name__)

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
# Shingles whose minima are taken in one numpy pass; fits the processor's cache.
_PASS = 1 << 15


def shingle_sets(texts: list[bytes | None], words: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``words`` words, A-Z lower-cased. A
    shorter text is one shingle; one without words has none."""
    hashes, at = word_hashes([t or b"" for t in texts], _LOWER)
    odd = mix(np.arange(11, 11 + words, dtype=np.uint64)) | np.uint64(1)
    runs = np.zeros(max(len(hashes) - words + 1, 0), np.uint64)
    for j in range(words):
        runs += hashes[j:j + len(runs)] * odd[j]
    runs = mix(runs)
    sets = []
    for start, end in zip(at[:-1], at[1:]):
        if end - start >= words:
            sets.append(np.unique(runs[start:end - words + 1]))
        elif end > start:
            part = hashes[start:end]
            sets.append(mix((part * odd[:len(part)]).sum(keepdims=True) + np.uint64(len(part))))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def minima(sets: list[np.ndarray], functions: int) -> np.ndarray:
    """A row of ``functions`` smallest hash values for each (non-empty) set."""
    seeds = mix(np.arange(1000, 1000 + 2 * functions, dtype=np.uint64))
    factor, shift = seeds[:functions] | np.uint64(1), seeds[functions:]
    out = np.empty((len(sets), functions), np.uint64)
    first = 0
    while first < len(sets):
        last, size = first, 0
        while last < len(sets) and (last == first or size + len(sets[last]) <= _PASS):
            size += len(sets[last])
            last += 1
        flat = np.concatenate(sets[first:last])
        starts = np.cumsum([0] + [len(s) for s in sets[first:last - 1]])
        hashed = np.empty_like(flat)
        for k in range(functions):
            np.multiply(flat, factor[k], out=hashed)
            np.add(hashed, shift[k], out=hashed)
            out[first:last, k] = np.minimum.reduceat(hashed, starts)
        first = last
    return out


def _lists(sets: list[np.ndarray]) -> pa.Array:
    return pa.ListArray.from_arrays(np.cumsum([0] + [len(s) for s in sets], dtype=np.int32),
                                    np.concatenate([*sets, np.zeros(0, np.uint64)]).view(np.int64))


def _slices(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Ids and shingle sets, a few hundred texts at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            yield part.column("id"), shingle_sets(part.column("_text").to_pylist(), words)


def _sketch(words: int, bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = mix(np.arange(bands * rows, dtype=np.uint64) + np.uint64(77)).reshape(bands, rows) | np.uint64(1)
        for ids, sets in _slices(batches, words):
            full = [s for s in sets if len(s)]
            keys = mix((mix(minima(full, bands * rows).reshape(len(full), bands, rows)) * weight).sum(axis=2)) if full else []
            each = iter(keys)
            yield pa.RecordBatch.from_pydict({
                "id": ids, "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "set_a": np.array([mix(s).sum() for s in sets], np.uint64).view(np.int64),
                "set_b": np.array([mix(s ^ np.uint64(0x5BF03635)).sum() for s in sets], np.uint64).view(np.int64),
                "bands": _lists([next(each) if len(s) else s for s in sets])})
    return run


def _full_sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in _slices(batches, words):
            yield pa.RecordBatch.from_pydict({"id": ids, "shingles": _lists(sets)})
    return run


def linked_groups(sets: list[np.ndarray], percent: int) -> list[list[int]]:
    """Indices of the (non-empty) ``sets`` grouped by the links 100 * shared >= percent * united.

    Groups grow set by set: one is marked, and all sets still without a group count their marked
    members. Memory is that of the sets, however many there are."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order], np.int64)
    member, times = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True, return_counts=True)[1:]
    # What one text alone holds is shared by no pair.
    own = [m[times[m] > 1] for m in np.split(member, np.cumsum(sizes)[:-1])]
    held_by = np.array([len(m) for m in own], np.int64)
    marked = np.zeros(len(times), np.int32)
    left = np.arange(len(sets))  # sets without a group, smallest first
    held, ends = np.concatenate(own), np.cumsum(held_by)
    groups = []
    while len(left):
        group, edge = [], [int(left[0])]
        held, ends, left = held[held_by[left[0]]:], ends[1:] - held_by[left[0]], left[1:]
        while edge:
            i = edge.pop()
            group.append(int(order[i]))
            # Sets that differ too much in size can't be linked.
            a, b = np.searchsorted(sizes[left], (-(-percent * sizes[i] // 100), 100 * sizes[i] // percent + 1))
            if a >= b or not held_by[i]:
                continue
            at = np.concatenate(([ends[a - 1] if a else 0], ends[a:b]))
            marked[own[i]] = 1
            both = np.diff(np.concatenate(([0], np.cumsum(marked[held[at[0]:at[-1]]])))[at - at[0]])
            marked[own[i]] = 0
            linked = np.zeros(len(left), bool)
            linked[a:b] = 100 * both >= percent * (sizes[i] + sizes[left[a:b]] - both)
            if linked.any():
                edge += left[linked].tolist()
                held = held[np.repeat(~linked, held_by[left])]
                left = left[~linked]
                ends = np.cumsum(held_by[left])
        groups.append(group)
    return groups


def _confirm(percent: int):
    def run(cell: pa.Table) -> pa.Table:
        src, dst = [], []
        clusters: dict[int, dict[int, np.ndarray]] = {}
        for batch in cell.to_batches():
            lists = batch.column("shingles")
            flat, at = lists.values.to_numpy().view(np.uint64), lists.offsets.to_numpy()
            for cluster, i, a, b in zip(batch.column("cluster").to_pylist(), batch.column("id").to_pylist(), at[:-1], at[1:]):
                clusters.setdefault(cluster, {})[i] = flat[a:b]
        for members in clusters.values():
            ids = sorted(members)
            for group in linked_groups([members[i] for i in ids], percent):
                least = ids[min(group)]
                src += [ids[i] for i in group if ids[i] != least]
                dst += [least] * (len(group) - 1)
        return pa.table({"src": pa.array(src, pa.int64()), "dst": pa.array(dst, pa.int64())})
    return run


def _links_in_clusters(members: DataFrame, percent: int, block: int) -> DataFrame:
    """Confirmed links (src, dst) that connect what the texts of each cluster connect.
    ``members`` has id, cluster, n_shingles and shingles."""
    weights = written(members.groupBy("cluster").agg(F.sum("n_shingles").alias("weight")), "clusters")
    total = weights.agg(F.sum("weight")).first()[0] or 0
    shelves = int(total // block) + 1
    sized = members.join(weights.withColumn("blocks", F.ceil(F.col("weight") / F.lit(block)).cast("int")), "cluster")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    compare = _confirm(percent)

    def run(cells: DataFrame) -> DataFrame:
        return cells.groupBy("cell").applyInArrow(compare, "src long, dst long")

    columns = ["cluster", "id", "shingles"]
    small = sized.where(F.col("blocks") == 1).select(
        F.xxhash64(F.lit("shelf"), F.pmod(F.xxhash64("cluster"), F.lit(shelves))).alias("cell"), *columns)
    large = sized.where(F.col("blocks") > 1).withColumn("own", own)
    # The first block meets every block.
    targets = F.when(F.col("own") == 0, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("own"))
    first = large.withColumn("other", F.explode(targets)).select(
        F.xxhash64("cluster", "other").alias("cell"), *columns)
    links = written(run(small.unionByName(first)), "confirmed")
    if weights.where(F.col("weight") > block).isEmpty():
        return links
    # What the first block left outside the main component meets everything else.
    roots = connected_components(links)
    placed = large.select("cluster", "id", "n_shingles", "blocks", "own") \
        .join(roots.withColumnRenamed("node", "id"), "id", "left").withColumn("root", F.coalesce("root", "id"))
    counts = placed.groupBy("cluster", "root").agg(F.count(F.lit(1)).alias("n"))
    main = counts.groupBy("cluster").agg(F.max_by("root", F.struct("n", "root")).alias("main"))
    loose = written(placed.join(main, "cluster").where(F.col("root") != F.col("main"))
                  .select("cluster", "id", "n_shingles"), "loose")
    strips = loose.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / F.lit(block)).cast("int").alias("strips"))
    every = large.join(strips, "cluster")
    across = every.withColumn("strip", F.explode(F.sequence(F.lit(0), F.col("strips") - 1))) \
        .select(F.xxhash64("cluster", "own", "strip").alias("cell"), *columns)
    down = every.join(loose.select("id"), "id", "left_semi") \
        .withColumn("strip", F.pmod(F.xxhash64("id", F.lit(1)), F.col("strips")).cast("int")) \
        .withColumn("own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .select(F.xxhash64("cluster", "own", "strip").alias("cell"), *columns)
    return links.unionByName(run(across.unionByName(down)))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5,
                    percent: int = 80, bands: int = 32, rows: int = 6, block: int = 400_000) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs``.

    Texts are linked when ``100 * shared >= percent * united`` over their sets of distinct
    ``words``-word shingles. component_id is the smallest id reachable over links and kept marks
    the document that stays. ``block`` bounds the shingles one task compares at a time.

    Null and blank texts have no shingles and stand alone. Rows with a null id are kept and
    have a null component_id unless an equal text has an id. Rows that repeat an id are judged
    each by its own text. Other columns are ignored.
    """
    own = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("binary").alias("_text"))
    sketches = written(own.mapInArrow(_sketch(words, bands, rows), "id long, n_shingles long, set_a long, set_b long, bands array<long>"),
                     "sketches")
    same = ["set_a", "set_b", "n_shingles"]
    distinct = written(sketches.where((F.col("n_shingles") > 0) & F.col("id").isNotNull())
                     .groupBy(*same).agg(F.min("id").alias("id"), F.any_value("bands").alias("bands")), "sets")
    keyed = distinct.select("id", F.explode("bands").alias("band"))
    buckets = keyed.groupBy("band").agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("n")).where("n > 1")
    near = keyed.join(buckets, "band").select(F.col("id").alias("src"), F.col("least").alias("dst"))
    clusters = written(connected_components(near).select(F.col("node").alias("id"), F.col("root").alias("cluster")), "clusters")
    sets = own.join(clusters.select("id"), "id", "left_semi").mapInArrow(_full_sets(words), "id long, shingles array<long>")
    members = written(sets.join(clusters, "id").withColumn("n_shingles", F.size("shingles").cast("long")), "members")
    classes = connected_components(_links_in_clusters(members, percent, block))
    roots = distinct.drop("bands").join(classes.withColumnRenamed("node", "id"), "id", "left") \
        .select(*same, F.coalesce("root", "id").alias("root"))
    component = F.coalesce("root", "id")
    return sketches.drop("bands").join(roots, same, "left").select(
        F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"))
