"""Groups of documents whose sets of word shingles are nearly the same.

Candidates come from min-hash bands: a pair with a similarity of 0.85 misses all 48
bands of 6 values once in 7 billion, one of 0.8 once in 2 million. Texts with the same set are one from the start.
Sets that merely share a passage meet in bands too, so those that meet are compared by
sketches, the last byte of each min-hash value. Only sets that agree in as many
bytes as a linked pair does, but for one in ten billion, form a candidate group, directly or through others.

Within a group, a signature tree finds the links. Each of its nodes holds the
OR-combined bitmaps of its documents' shingles and the range of their set sizes. A
dual traversal compares the tree with itself and drops each pair of nodes whose largest
possible overlap is too small. What is left is compared exactly, unless both documents are
connected already. Groups too large for one task are cut into blocks, compared pair by pair.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scour.llm.tables import ROW, chosen_rows, keyed, read_table, stored
from scour.llm.words import mix, text_parts, word_hashes

SHINGLE = 4
PERCENT = 85
BANDS, BAND_ROWS = 48, 6
BLOCK = 2000
BUCKET = 8000
LEAF = 16
_FACTORS = np.random.default_rng(4).integers(1, 1 << 62, (2, BANDS * BAND_ROWS), np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, words: int = SHINGLE) -> list[np.ndarray]:
    """The sorted distinct 64-bit hashes of each text's shingles.

    A text with fewer words has one shingle, all of them; one without words has none.
    """
    hashes, begins = word_hashes(texts)
    rolled = np.zeros(len(hashes), np.uint64)
    for i in range(words):
        rolled[:len(hashes) - i or None] += hashes[i:] * _FACTORS[0, i]
    rolled = mix(rolled)
    sets = []
    for a, b in zip(begins[:-1].tolist(), begins[1:].tolist()):
        if b - a >= words:
            sets.append(np.unique(rolled[a:b - words + 1]))
        else:
            whole = (hashes[a:b] * _FACTORS[1, :b - a]).sum(dtype=np.uint64, keepdims=True) + np.uint64(b - a)
            sets.append(mix(whole) if b > a else whole[:0])
    return sets


def set_names(sets: list[np.ndarray]) -> np.ndarray:
    """A 64-bit name for each set, the same for equal sets."""
    sums = np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64)
    return mix(sums * np.uint64(3) + np.array([len(s) for s in sets], np.uint64)).view(np.int64)


def signatures(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For each non-empty set, a hash of each band of its min-hash values, and the last byte of each value."""
    lows = np.empty((len(sets), BANDS * BAND_ROWS), np.uint32)
    factors, shifts = (_FACTORS >> np.uint64(31)).astype(np.uint32) | np.uint32(1)
    for i, s in enumerate(sets):
        high = (s >> np.uint64(32)).astype(np.uint32)
        lows[i] = np.min([np.min(high[k:k + 4096, None] * factors + shifts, axis=0) for k in range(0, len(high), 4096)], axis=0)
    bands = lows.reshape(len(sets), BANDS, BAND_ROWS).astype(np.uint64) + np.uint64(1)
    keys = mix((bands * _FACTORS[0, :BAND_ROWS]).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
    return keys, lows.astype(np.uint8)


def _sign(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for part in text_parts(batches):
        sets = shingle_sets(part.column("text"), words)
        full = np.array([len(s) > 0 for s in sets], bool)
        ends = np.append(0, np.cumsum(BANDS * full)).astype(np.int32)
        keys, sketches = signatures([s for s in sets if len(s)])
        held = iter(sketches)
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(set_names(sets)), pa.array([len(s) for s in sets], pa.int64()),
             pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel(), pa.int64())),
             pa.array([next(held).tobytes() if f else None for f in full], pa.binary())], ["doc_id", "set", "size", "bands", "sketch"])


def least_agreeing(percent: int) -> int:
    """In how many bytes the sketches of two sets with a similarity of ``percent`` agree, but for one pair in ten billion."""
    n, p, below = BANDS * BAND_ROWS, percent / 100, 0.0
    for k in range(n + 1):
        below += math.comb(n, k) * p ** k * (1 - p) ** (n - k)
        if below > 1e-10:
            return k
    return n


def alike(sketches: np.ndarray, least: int, sides: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Pairs of ``sketches`` that agree in ``least`` bytes or more, and connect all that such pairs connect.

    With ``sides``, only pairs from different sides are compared.
    """
    left, reached, pairs = np.arange(len(sketches)), [], []
    while len(left):
        if not reached:
            reached, left = [int(left[0])], left[1:]
        one = reached.pop()
        near = np.count_nonzero(sketches[left] == sketches[one], axis=1) >= least
        if sides is not None:
            near &= sides[left] != sides[one]
        found = left[near].tolist()
        pairs += [(one, other) for other in found]
        reached += found
        left = left[~near]
    return pairs


def _runs(batches: Iterator[pa.RecordBatch], key: str, value: str) -> Iterator[tuple[list[tuple], np.ndarray | None]]:
    """Each run of rows of the same ``key``, ``low`` and ``high`` block: block, set and ``value`` of each, and the blocks if they differ."""
    rows = (row for b in batches for row in zip(*(b.column(c).to_pylist() for c in (key, "low", "high", "block", "set", value))))
    for (_, low, high), run in itertools.groupby(rows, key=lambda r: r[:3]):
        run = [r[3:] for r in run]
        yield run, np.array([r[0] for r in run]) if low != high else None


def _pairs(run: list[tuple], pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"a": pa.array([run[i][1] for i, _ in pairs], pa.int64()),
                                       "b": pa.array([run[j][1] for _, j in pairs], pa.int64())})


def _meet(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for run, sides in _runs(batches, "band", "sketch"):
        sketches = np.frombuffer(b"".join(r[2] for r in run), np.uint8).reshape(len(run), -1)
        yield _pairs(run, alike(sketches, least, sides))


def in_blocks(sets: DataFrame, key: str, value: str) -> DataFrame:
    """The rows of each ``key`` once for every pair of its ``blocks`` that they belong to, the pair's rows together."""
    sets = (sets.withColumn("block", F.pmod(F.xxhash64("set"), "blocks").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    return (sets.select(key, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "set", value)
            .repartition(key, "low", "high").sortWithinPartitions(key, "low", "high", "set"))


def candidate_groups(signed: DataFrame, percent: int = PERCENT, bucket: int = BUCKET) -> DataFrame:
    """``node`` and ``label``: the sets of ``signed`` (set, bands, sketch; one row a set) that may link, and their group."""
    bands = signed.select("set", F.explode("bands").alias("band"))
    shared = stored(bands.groupBy("band").agg(F.count("*").alias("sets")).where("sets > 1")
                    .select("band", F.ceil(F.col("sets") / bucket).cast("int").alias("blocks")), "bands")
    met = bands.join(shared, "band").join(signed.select("set", "sketch"), "set")
    return components(in_blocks(met, "band", "sketch").mapInArrow(partial(_meet, least=least_agreeing(percent)), "a long, b long"))


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``label``, the smallest node it can reach, for all nodes of ``edges`` (a, b).

    Every round takes the smallest label among neighbours, then that label's own label,
    which doubles the distance covered; each round's labels are written and read back.
    """
    # Of a node's smaller neighbours, all but the smallest are tied to that one instead: a dense group keeps about one edge a node.
    down = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "pairs")
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    up = down.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    edges = least.select("a", F.col("least").alias("b")).union(up).distinct()
    edges = stored(edges.union(edges.select("b", "a")).distinct(), "edges")
    labels = stored(edges.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("label")), "labels")
    while True:
        seen = (edges.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("seen")))
        nearer = labels.join(seen, F.col("node") == F.col("a")).select("node", F.col("label").alias("old"), F.least("label", "seen").alias("via"))
        jump = labels.select(F.col("node").alias("via"), F.col("label").alias("beyond"))
        step = stored(nearer.join(jump, "via").select("node", "old", F.least("via", "beyond").alias("label")), "labels")
        labels = step.select("node", "label")
        if not step.where("old != label").take(1):
            return labels


def tree_links(sets: list[np.ndarray], sides: np.ndarray | None = None, percent: int = PERCENT) -> list[tuple[int, int]]:
    """Pairs of ``sets`` with a Jaccard similarity of ``percent`` or more that connect all that such pairs connect.

    With ``sides``, only pairs from different sides are compared.
    """
    order = sorted(range(len(sets)), key=lambda i: int(sets[i][0]))  # near copies mostly share their smallest hash
    sizes = np.array([len(sets[i]) for i in order])
    width = 1 << int(np.clip(np.ceil(np.log2(8 * sizes.max())), 10, 17))
    bits = np.zeros((len(order), width // 64), np.uint64)
    for row, i in enumerate(order):
        marks = np.zeros(width, bool)
        marks[sets[i] & np.uint64(width - 1)] = True
        bits[row] = np.packbits(marks).view(np.uint64)
    # Shingles that share a bit with another of their set: an overlap may exceed the shared bits by so many.
    hidden = sizes - np.bitwise_count(bits).sum(axis=1)
    levels = [(bits, sizes, sizes, hidden)]
    while len(levels[-1][0]) > 1:
        low, cuts = levels[-1], np.arange(0, len(levels[-1][0]), LEAF)
        levels.append((np.bitwise_or.reduceat(low[0], cuts), np.minimum.reduceat(low[1], cuts),
                       np.maximum.reduceat(low[2], cuts), np.maximum.reduceat(low[3], cuts)))

    def possible(level: int, p: np.ndarray, q: np.ndarray) -> np.ndarray:
        b, least, most, extra = levels[level]
        fits = (100 * most[p] >= percent * least[q]) & (100 * most[q] >= percent * least[p])
        p, q = p[fits], q[fits]
        shared = np.concatenate([np.bitwise_count(b[p[k:k + 4096]] & b[q[k:k + 4096]]).sum(axis=1, dtype=np.int64)
                                 for k in range(0, len(p), 4096)] or [np.empty(0, np.int64)])
        fits[fits] = (100 + percent) * (shared + np.minimum(extra[p], extra[q])) >= percent * (least[p] + least[q])
        return fits

    root = np.arange(len(order))
    links = []

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    # Depth first, a level's pairs in portions: early links spare later comparisons.
    stack = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        level, p, q = stack.pop()
        if len(p) > 64 and level:
            stack.append((level, p[64:], q[64:]))
            p, q = p[:64], q[:64]
        if not level:
            apart = p < q
            if sides is not None:
                apart &= sides[np.array(order)[p]] != sides[np.array(order)[q]]
            p, q = p[apart], q[apart]
        keep = possible(level, p, q)
        p, q = p[keep], q[keep]
        if level:
            below = len(levels[level - 1][0])
            grid = np.arange(LEAF)
            a = (p[:, None, None] * LEAF + grid[:, None] + 0 * grid).ravel()
            c = (q[:, None, None] * LEAF + grid + 0 * grid[:, None]).ravel()
            real = (a <= c) & (a < below) & (c < below)
            stack.append((level - 1, a[real], c[real]))
            continue
        for i, j in zip(p.tolist(), q.tolist()):
            x, y = top(i), top(j)
            if x != y:
                one, two = sets[order[i]], sets[order[j]]
                both = len(np.intersect1d(one, two, assume_unique=True))
                if 100 * both >= percent * (len(one) + len(two) - both):
                    root[max(x, y)] = min(x, y)
                    links.append((order[i], order[j]))
    return links


def _link(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for run, sides in _runs(batches, "label", "shingles"):
        yield _pairs(run, tree_links([np.frombuffer(r[2], np.uint64) for r in run], sides, percent))


def _wanted_sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """The shingles of each text whose set is the one asked for."""
    for part in text_parts(batches):
        sets = shingle_sets(part.column("text"), words)
        right = np.flatnonzero(set_names(sets) == part.column("set").to_numpy())
        kept = part.take(pa.array(right)).select(["label", "blocks", "set"])
        yield pa.RecordBatch.from_arrays([*kept.columns, pa.array([sets[i].tobytes() for i in right], pa.binary())],
                                         ["label", "blocks", "set", "shingles"])


def near_copy_groups(docs: DataFrame, words: int = SHINGLE, percent: int = PERCENT, block: int = BLOCK,
                     bucket: int = BUCKET) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs``.

    Two documents link if their sets of shingles of ``words`` words have a Jaccard similarity of
    ``percent`` or more; ``component_id`` is the smallest ``doc_id`` reachable by links. Texts without
    words link with nothing. Rows without a ``doc_id`` link like others, and have a null
    ``component_id`` if no row that they reach has one. A task compares at most two blocks of about
    ``block`` sets of a candidate group at a time, or of ``bucket`` sketches of a band.
    """
    signed = stored(docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].alias("text"))
                    .mapInArrow(partial(_sign, words=words), "doc_id long, set long, size long, bands array<long>, sketch binary"), "signatures")
    members = stored(signed.where("size > 0").groupBy("set")
                     .agg(F.min("doc_id").alias("doc_id"), *(F.any_value(c).alias(c) for c in ("bands", "sketch"))), "sets")
    groups = candidate_groups(members, percent, bucket)
    members = members.select("set", "doc_id")
    counts = groups.groupBy("label").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    wanted = (groups.join(counts, "label").join(members, F.col("node") == F.col("set"))
              .select(F.col("doc_id").alias("member"), "set", "label", "blocks"))
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].alias("text")).join(
        wanted, F.col("doc_id").eqNullSafe(F.col("member")))
    sets = (texts.select("text", "label", "blocks", "set")
            .mapInArrow(partial(_wanted_sets, words=words), "label long, blocks int, set long, shingles binary"))
    linked = components(in_blocks(sets, "label", "shingles").mapInArrow(partial(_link, percent=percent), "a long, b long"))
    smallest = members.join(linked, F.col("set") == F.col("node")).groupBy("label").agg(F.min("doc_id").alias("component_id"))
    # One row a set, stored: the join with all documents then has an exchange on either side, so a set that many share can be split.
    names = stored(members.join(linked, F.col("set") == F.col("node"), "left").join(smallest, "label", "left")
                   .select("set", F.coalesce("component_id", "doc_id").alias("component_id")), "groups")
    return (signed.select("doc_id", "set", "size").join(names, "set", "left")
            .select("doc_id", F.col("size").alias("n_shingles"),
                    F.when(F.col("size") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")))


def without_near_copies(docs: DataFrame, words: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """One row of ``docs`` for each group, that with the smallest ``doc_id``, whether or not ids repeat or are missing."""
    docs = keyed(docs, "rows-with-near-copies")
    groups = near_copy_groups(docs.select(F.col(ROW).alias("doc_id"), "text"), words, percent)
    return chosen_rows(docs, groups, "component_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the first of all that near copies connect it with."""
    return near_copy_groups(read_table(spark, folder, "documents"))
