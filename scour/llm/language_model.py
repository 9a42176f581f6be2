"""Log-probabilities of texts from a log-bilinear model over the whole corpus.

The model predicts each word from the last frequent word before it, and from whether
rarer words came in between: the product of two learned vectors and a bias, normalised over
all frequent words, the end of the text and one entry for all rarer words together. Rarer
words form classes by their hash, and a second model of the same kind predicts the class from the word right
before, or from that word's class, so that the order of rare words counts too. Within its class, a word has its share by
its count in the corpus.

Words and pairs are counted over all training texts by Spark. The vectors are fitted to
the pair counts by noise-contrastive estimation, with the noise taken at its expected
value, so that each step is a few matrix products of a size that the corpus doesn't change.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scour.llm.tables import read_table, stored, whole_text
from scour.llm.words import text_parts, word_hashes

FREQUENT = 1024
CLASS_BITS = 10  # of a rarer word's hash; they name its class
CLASSES = 1 << CLASS_BITS
NEARBY = 1 << 19  # counts that every task holds; those of rarer words are joined
SIZE, NOISE, STEPS = 24, 8, 150
END = np.uint64(1)
SMOOTHING = 0.1


class Counts(NamedTuple):
    """``words`` (sorted hashes) with their ``counts``; ``frequent`` of them, sorted; totals over all words."""

    words: np.ndarray
    counts: np.ndarray
    frequent: np.ndarray
    tokens: int
    distinct: int


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of each text's words and its end, and where each text begins."""
    hashes, begins = word_hashes(texts)
    ends = begins[1:]
    return np.insert(hashes, ends, END), begins + np.arange(len(begins))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_parts(batches, size=16 << 20):
        words, counts = np.unique(tokens(part.column("text"))[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])


def contexts(hashes: np.ndarray, begins: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token what it is seen after, and what it is, as numbers.

    A token is its place in ``frequent``, or the number after them for all other words.
    It is seen after the last frequent word of its text (or the start, which counts as an
    end), plus ``len(frequent)`` if other words came in between.
    """
    place = np.searchsorted(frequent, hashes)
    known = frequent[np.minimum(place, len(frequent) - 1)] == hashes
    here = np.where(known, place, len(frequent))
    # The start of each text is an entry of its own, so that nothing looks beyond it.
    line = np.insert(here, begins[:-1], np.searchsorted(frequent, END))
    at = np.arange(len(line))
    last = np.maximum.accumulate(np.where(line < len(frequent), at, 0))[:-1]
    before = line[last] + len(frequent) * (last < at[:-1])
    starts = begins[:-1] + np.arange(len(begins) - 1)
    return np.delete(np.insert(before, 0, 0), starts), here


def classes(hashes: np.ndarray, begins: np.ndarray, here: np.ndarray, n_frequent: int, start: int) -> tuple[np.ndarray, np.ndarray]:
    """For each token the entry right before it and its own class.

    The entry is a frequent word's place or, after these, the number of a rarer word's class; ``start`` stands before a text.
    """
    own = (hashes >> np.uint64(64 - CLASS_BITS)).astype(np.int64)
    before = np.insert(np.where(here < n_frequent, here, n_frequent + own)[:-1], 0, start)
    before[begins[:-1]] = start
    return before, own


def _count_pairs(frequent: np.ndarray):
    """Pairs of both models; those of the second are numbered after the first's."""
    start, width = int(np.searchsorted(frequent, END)), len(frequent) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_parts(batches, size=16 << 20):
            hashes, begins = tokens(part.column("text"))
            before, here = contexts(hashes, begins, frequent)
            after, own = classes(hashes, begins, here, len(frequent), start)
            rarer = here == len(frequent)
            numbers = np.append(before * width + here, 2 * len(frequent) * width + after[rarer] * CLASSES + own[rarer])
            pairs, counts = np.unique(numbers, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "n"])
    return count


def fit_pairs(pairs: np.ndarray, size: int = SIZE, noise: int = NOISE, steps: int = STEPS) -> np.ndarray:
    """Normalised log10-probabilities (contexts x words), fitted to a matrix of pair counts.

    Noise-contrastive estimation tells the pairs seen from ``noise`` times as many whose words
    are drawn by frequency; Adam climbs its expected value.
    """
    pairs = pairs.astype(np.float32)
    share = ((pairs.sum(axis=0) + 0.5) / (pairs.sum() + 0.5 * pairs.shape[1])).astype(np.float32)
    both = pairs + noise * pairs.sum(axis=1, keepdims=True) * share
    scale = np.float32(1 / max(1.0, float(pairs.sum())))
    random = np.random.default_rng(5)
    values = [random.normal(0, 0.1, (n, size)).astype(np.float32) for n in pairs.shape] + [np.log(share)]
    slopes = [[np.zeros_like(v), np.zeros_like(v)] for v in values]
    pull = np.empty_like(pairs)
    for step in range(1, steps + 1):
        after, words, bias = values
        np.matmul(after, words.T, out=pull)
        pull += bias - np.log(noise * share)
        # The probability that a pair was seen rather than drawn, then the slope, in the same memory.
        np.exp(-np.clip(pull, -30, 30, out=pull), out=pull)
        pull += 1
        np.divide(both, pull, out=pull)
        np.subtract(pairs, pull, out=pull)
        pull *= scale
        for value, slope, (mean, square) in zip(values, (pull @ words, pull.T @ after, pull.sum(axis=0)), slopes):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            value += 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-9)
    np.matmul(values[0], values[1].T, out=pull)
    pull += values[2]
    pull -= pull.max(axis=1, keepdims=True)
    pull -= np.log(np.exp(pull).sum(axis=1, keepdims=True))
    return pull / np.float32(np.log(10))


def train(training: DataFrame, frequent: int = FREQUENT, nearby: int = NEARBY) -> tuple[DataFrame, Counts, np.ndarray, np.ndarray]:
    """Count and fit: the table of all word counts, those that tasks hold, and both models' log10-probabilities."""
    counts = stored(training.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # The smallest count that leaves at most ``nearby`` words, found from a few hundred steps of counts.
    step = F.floor(F.log2("n") * 8)
    steps = sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True)
    held, least = 0, float("inf")
    for row in steps:
        held += row["count"]
        if held > nearby:
            break
        least = row["step"]
    table = counts.where(step >= (least if held else 0)).toArrow()
    words, numbers = table["word"].to_numpy().view(np.uint64), table["n"].to_numpy()
    order = np.argsort(words)
    top = words[np.lexsort((words, -numbers))][:frequent]
    known = Counts(words[order], numbers[order], np.union1d(top, [END]), int(total), int(distinct))
    seen = (training.mapInArrow(_count_pairs(known.frequent), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))).toArrow()
    n_frequent = len(known.frequent)
    first = 2 * n_frequent * (n_frequent + 1)
    pairs = np.zeros(first + (n_frequent + CLASSES) * CLASSES, np.float32)
    pairs[seen["pair"].to_numpy()] = seen["n"].to_numpy()
    return counts, known, fit_pairs(pairs[:first].reshape(2 * n_frequent, -1)), fit_pairs(pairs[first:].reshape(-1, CLASSES))


def class_sizes(counts: DataFrame, known: Counts) -> np.ndarray:
    """The log10 of the smoothed counts of each class, with one unknown word in each."""
    name = F.shiftrightunsigned("word", 64 - CLASS_BITS).cast("int")
    sums = np.zeros(CLASSES)
    for row in counts.groupBy(name.alias("name")).agg(F.sum(F.col("n") + SMOOTHING).alias("n")).collect():
        sums[row["name"]] = row["n"]
    own = np.isin(known.words, known.frequent)
    sums -= np.bincount((known.words[own] >> np.uint64(64 - CLASS_BITS)).astype(np.int64), known.counts[own] + SMOOTHING, CLASSES)
    return np.log10(np.maximum(sums, 0) + SMOOTHING)


def _score(model):
    """Sums over each text but for the words without a count at hand, which ``rare`` lists."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, table, of_class, sizes = model.value
        start = int(np.searchsorted(held.frequent, END))
        for part in text_parts(batches):
            hashes, begins = tokens(part.column("text"))
            before, here = contexts(hashes, begins, held.frequent)
            place = np.minimum(np.searchsorted(held.words, hashes), max(len(held.words) - 1, 0))
            near = held.words[place] == hashes if len(held.words) else np.zeros(len(hashes), bool)
            weight = np.log10(np.where(near, held.counts[place] if len(held.words) else 0, 0) + SMOOTHING) * near
            other = here == len(held.frequent)
            after, own = classes(hashes, begins, here, len(held.frequent), start)
            add = lambda x: np.add.reduceat(x.astype(np.float64), begins[:-1])
            far = np.flatnonzero(~near)
            rare = pa.ListArray.from_arrays(pa.array(np.searchsorted(far, begins).astype(np.int32)), pa.array(hashes[far].view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), part.column("doc_id"), part.column("held_out"), pa.array(np.diff(begins)),
                 pa.array(add(near).astype(np.int64)), pa.array(add(weight)),
                 pa.array(add(table[before, here] + other * (of_class[after, own] + weight - sizes[own]))), rare],
                ["row", "doc_id", "held_out", "n_tokens", "n_near", "base_sum", "sum", "rare"])
    return score


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` for each row of ``docs``.

    ``docs`` has ``doc_id``, ``held_out`` and ``text``; the model learns from the texts of ``training``.
    Words are runs without ASCII white space, A-Z as a-z, and each text ends with one more token. A
    null text is empty. ``score`` is the model's log10-probability of the text, ``base_score`` that
    of smoothed word frequencies. Without training texts, all words are equally unknown.
    """
    counts, known, table, of_class = train(training)
    total = np.log10(known.tokens + SMOOTHING * (known.distinct + 1))
    model = docs.sparkSession.sparkContext.broadcast((known, table, of_class, class_sizes(counts, known)))
    named = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "held_out", "text")
    sums = stored(named.mapInArrow(_score(model),
                                   "row long, doc_id long, held_out boolean, n_tokens long, n_near long, base_sum double, "
                                   "sum double, rare array<long>"), "text-sums")
    rare = sums.select("row", F.explode("rare").alias("word")).join(counts, "word", "left")
    rare = rare.groupBy("row").agg(F.count("n").alias("n_far"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("far"))
    far = F.coalesce("far", F.lit(0.0))
    return sums.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_near") + F.coalesce("n_far", F.lit(0))).alias("n_known"),
        F.lit(known.tokens).cast("long").alias("train_tokens"),
        (F.col("base_sum") + far - F.col("n_tokens") * float(total)).alias("base_score"), (F.col("sum") + far).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents; those whose doc_id's checksum ends in 0 are held out of training."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.coalesce(docs["doc_id"].cast("string"), F.lit("")).cast("binary")) % 10 == 0
    docs = docs.select(docs["doc_id"].cast("long").alias("doc_id"), held_out.alias("held_out"), whole_text(docs).alias("text"))
    return score_texts(docs, docs.where("not held_out").select("text"))
