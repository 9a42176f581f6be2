"""From raw documents to training tokens: what to run, in which order.

Each stage takes all documents that the one before it kept. Its result is written to the
cluster's shared folder and read back, so a lost executor never costs a finished stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from scour.llm import exact_copies, mixing, near_copies, toxicity, word_pieces
from scour.llm.tables import read_table, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a chain of classifiers, fitted on the labelled ones, doesn't reject."""
    return toxicity.without_toxic(docs, read_table(spark, folder, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of those whose texts differ in white space at most."""
    return exact_copies.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group connected by nearly equal sets of word shingles."""
    return near_copies.without_near_copies(docs, words=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as a mix of all sources by weight takes them."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document, and the text decoded from them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], word_pieces.TOKENIZER)
    return word_pieces.encode_and_decode(docs, tokenizer)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the documents of the folder ``sf_dir`` through all stages."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
