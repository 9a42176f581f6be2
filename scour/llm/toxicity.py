"""Rating texts by a chain of linear classifiers.

The categories are rated in a fixed order, and each classifier also sees the
probabilities of those before it. In training these come from classifiers that
were fitted without the text in question (out of fold), as they will be for new texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scour.llm.tables import read_table
from scour.llm.words import text_parts, word_hashes

CHAIN = ("quality", "toxic")
SAMPLE = 4_000  # labelled texts to fit on, at most
FEATURES = 1 << 18
FOLDS, STEPS = 3, 100
SIGNIFICANT = 5.0  # standard errors by which a word's share of texts must differ between a category and the rest


def word_shares(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's words as numbers below FEATURES, their weight, and where each text begins.

    The weights of a text's words are equal, and their squares sum to 100.
    """
    hashes, begins = word_hashes(texts, letters_only=True)
    lengths = np.diff(begins)
    return (hashes >> np.uint64(46)).astype(np.int32), np.repeat(10 / np.sqrt(np.maximum(lengths, 1)), lengths), begins


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_parts(batches):
        words, _, begins = word_shares(part.column("text"))
        held = [words[a:b].tobytes() for a, b in zip(begins[:-1], begins[1:])]
        yield pa.RecordBatch.from_arrays([*part.drop_columns(["text"]).columns, pa.array(held, pa.binary())],
                                         [*part.drop_columns(["text"]).schema.names, "words"])


def telling_words(words: np.ndarray, rows: np.ndarray, truth: np.ndarray) -> np.ndarray:
    """Which words occur in significantly more, or fewer, texts of the category than of the rest."""
    pairs = np.unique(rows.astype(np.int64) * FEATURES + words)
    rows, words = pairs // FEATURES, pairs % FEATURES
    inside = max(truth.sum(), 1)
    outside = max(len(truth) - truth.sum(), 1)
    hits, every = np.bincount(words, truth[rows], FEATURES), np.bincount(words, minlength=FEATURES)
    share = (every + 0.5) / (len(truth) + 1)
    error = np.sqrt(share * (1 - share) * (1 / inside + 1 / outside))
    return (every >= 3) & (np.abs(hits / inside - (every - hits) / outside) >= SIGNIFICANT * error)


def fit_linear(words: np.ndarray, weights: np.ndarray, begins: np.ndarray, known: np.ndarray, truth: np.ndarray,
               steps: int = STEPS) -> tuple[np.ndarray, np.ndarray]:
    """Logistic regression on the telling words and the dense columns ``known``; the bias is its last weight."""
    rows = np.repeat(np.arange(len(truth)), np.diff(begins))
    telling = telling_words(words, rows, truth)[words]
    words, weights, rows = words[telling], weights[telling], rows[telling]
    dense = np.column_stack([known, np.ones(len(truth))])
    values = [np.zeros(FEATURES), np.zeros(dense.shape[1])]
    slopes = [[np.zeros_like(v), np.zeros_like(v)] for v in values]
    for step in range(1, steps + 1):
        rated = np.bincount(rows, values[0][words] * weights, len(truth)) + dense @ values[1]
        miss = truth - 1 / (1 + np.exp(-np.clip(rated, -30, 30)))
        pulls = (np.bincount(words, miss[rows] * weights, FEATURES) / len(truth) - 1e-6 * values[0], miss @ dense / len(truth))
        for value, slope, (mean, square) in zip(values, pulls, slopes):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            value += 0.3 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return values[0], values[1]


def rate(model: tuple[np.ndarray, np.ndarray], words, weights, begins, known) -> np.ndarray:
    """The probability of the model's category for each text."""
    rows = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    rated = np.bincount(rows, model[0][words] * weights, len(begins) - 1) + np.column_stack([known, np.ones(len(begins) - 1)]) @ model[1]
    return 1 / (1 + np.exp(-np.clip(rated, -30, 30)))


def fit_chain(texts: Sequence[bytes], labels: np.ndarray, folds: int = FOLDS) -> tuple[list, float]:
    """A model for each column of ``labels``, and the limit for the last.

    The limit is where the out-of-fold probabilities of the last category have the best F1.
    """
    held = [np.frombuffer(t, np.int32) for t in texts]

    def of(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        lengths = np.array([len(held[i]) for i in rows])
        return (np.concatenate([held[i] for i in rows]), np.repeat(10 / np.sqrt(np.maximum(lengths, 1)), lengths),
                np.insert(np.cumsum(lengths), 0, 0))

    fold, everyone = np.arange(len(held)) % folds, np.arange(len(held))
    known, models = np.empty((len(held), 0)), []
    for truth in labels.T:
        unseen = np.zeros(len(held))
        for f in range(min(folds, len(held))):
            rest, part = np.flatnonzero(fold != f), np.flatnonzero(fold == f)
            if len(rest):
                unseen[part] = rate(fit_linear(*of(rest), known[rest], truth[rest]), *of(part), known[part])
        models.append(fit_linear(*of(everyone), known, truth))
        known = np.column_stack([known, unseen])
    order = np.argsort(-unseen)
    hits = np.cumsum(truth[order])
    best = int(np.argmax(2 * hits / (np.arange(1, len(order) + 1) + max(1, truth.sum()))))
    after = unseen[order[min(best + 1, len(order) - 1)]]
    return models, float((unseen[order[best]] + after) / 2)


def rate_texts(docs: DataFrame, labels: DataFrame, chain: Sequence[str] = CHAIN, sample: int = SAMPLE) -> DataFrame:
    """All columns of ``docs``, a probability ``<category>_probability`` each, and ``rejected``.

    The chain is fitted on at most ``sample`` texts of ``docs``, one for each ``doc_id``, for which ``labels`` (doc_id and a
    0/1 column for each category) has every label, chosen by a hash of ``doc_id``. ``rejected`` says
    whether the last category applies. Null and empty texts are rated as texts without words. If no
    text has labels, probabilities are null and nothing is rejected. Input columns with the names of
    results are replaced.
    """
    made = [f"{c}_probability" for c in chain]
    kept = [c for c in docs.columns if c.lower() not in {*made, "rejected"}]
    docs = docs.select(*[F.col(f"`{c}`") for c in kept])
    full = labels.select(F.col("doc_id").alias("labelled"), *chain).dropna().dropDuplicates(["labelled"])
    present = full.join(docs.select("doc_id"), F.col("doc_id") == F.col("labelled"), "left_semi")
    chosen = present.orderBy(F.xxhash64("labelled"), "labelled").limit(sample)  # its size is bounded, so it may be broadcast
    known = (docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled"))
             .groupBy("doc_id", *[F.col(c).cast("int").alias(c) for c in chain]).agg(F.min("text").alias("text")))
    schema = "doc_id long, " + ", ".join(f"{c} int" for c in chain) + ", words binary"
    fitted = known.mapInArrow(_features, schema).toPandas().sort_values("doc_id", kind="stable")
    if not len(fitted):
        return docs.select("*", *[F.lit(None).cast("double").alias(m) for m in made], F.lit(False).alias("rejected"))
    models, limit = fit_chain(fitted["words"].tolist(), fitted[list(chain)].to_numpy(float))
    shared = docs.sparkSession.sparkContext.broadcast(models)
    place = docs.columns.index(next(c for c in docs.columns if c.lower() == "text"))

    def ratings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_parts(batches, place):
            words = word_shares(part.column(place))
            known = np.empty((len(part), 0))
            for model in shared.value:
                known = np.column_stack([known, rate(model, *words, known)])
            yield pa.RecordBatch.from_arrays([*part.columns, *map(pa.array, known.T), pa.array(known[:, -1] > limit)],
                                             [*part.schema.names, *made, "rejected"])

    fields = [T.StructField(m, T.DoubleType()) for m in made] + [T.StructField("rejected", T.BooleanType())]
    return docs.mapInArrow(ratings, T.StructType([*docs.schema.fields, *fields]))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the chain doesn't reject."""
    rated = rate_texts(docs, labels)
    return rated.where("not rejected").select(*[F.col(f"`{c}`") for c in docs.columns])


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings of all documents by a chain fitted on the labelled ones."""
    rated = rate_texts(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return rated.select("doc_id", "quality_probability", "toxic_probability", "rejected")
