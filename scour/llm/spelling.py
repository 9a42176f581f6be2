"""Grouping spelling variants of words with a dictionary of trie-node pairs.

Two words are near if one inserted, deleted or replaced character turns one into the other. All words stand
in a trie, and once more, reversed, in a second one. The node of the first trie at which a word's first part
ends and the node of the second at which its last part ends name both parts by two numbers. A word is
entered under such a pair for each character left out, and for each place where nothing is. Near words, and only
they, meet under a pair:

* words that leave out a character there differ in that one character;
* the word that leaves out nothing there lacks the character of the others.

So no two words are ever compared. A pair's entries differ in one character, which bounds their number by the
size of the alphabet. The tries are built from ranges of the sorted words, each in one task.
"""

from __future__ import annotations

import math
import os
from bisect import bisect_right

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scour.llm.tables import stored, whole_text

LETTERS = r"A-Za-zÀ-ÿ"
SHORTEST, LEAST = 6, 5  # characters and occurrences that a word must have
TIMES = 5  # a word's form must occur so many times as often
RANGE = 50_000  # sorted words that one task enters in a trie, about


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z as a-z; other letters stay as they are."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def count_words(docs: DataFrame, shortest: int = SHORTEST, least: int = LEAST) -> DataFrame:
    """``word`` and its occurrences ``n``, for runs of letters in the texts of ``docs`` that are long and frequent enough."""
    runs = F.regexp_extract_all(whole_text(docs), F.lit(f"[{LETTERS}]{{{shortest},}}"), F.lit(0))
    return (docs.select(F.explode(runs).alias("word")).groupBy(lower_ascii(F.col("word")).alias("word"))
            .agg(F.count("*").alias("n")).where(F.col("n") >= least))


def number_nodes(words: list[str], number: int, known: list[tuple[str, list[int]]] = ()) -> list[list[int]]:
    """For each of the sorted ``words`` the trie nodes from the root to its end; new ones are numbered from ``number``.

    ``known`` are words next to these in order, with nodes that have their numbers already.
    """
    found, last, path = [], "", [0]
    for word in words:
        shared = len(os.path.commonprefix([word, last]))
        path = path[:shared + 1]
        for other, nodes in known:
            path += nodes[len(path):len(os.path.commonprefix([word, other])) + 1]
        new = len(word) + 1 - len(path)
        path = path + list(range(number, number + new))
        number += new
        found.append(path)
        last = word
    return found


def trie_nodes(words: DataFrame, count: int) -> DataFrame:
    """``words`` with ``nodes``, the trie nodes of ``word``, and ``place``, a number that grows with its order.

    Ranges of the sorted words are numbered apart. Nodes on the way to the first word of a range are the only ones
    that two ranges can share, so these are numbered beforehand.
    """
    ranges = words.repartitionByRange(-(-count // RANGE), "word").groupBy(F.spark_partition_id()).agg(F.min("word").alias("first"))
    firsts = sorted(row["first"] for row in ranges.collect())
    paths = number_nodes(firsts, 1)
    known = words.sparkSession.sparkContext.broadcast((firsts, list(zip(firsts, paths))))

    @F.pandas_udf("int")
    def range_of(word: pd.Series) -> pd.Series:
        return word.map(lambda w: bisect_right(known.value[0], w)).astype("int32")

    def number(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("word", ignore_index=True)
        at = int(part["range"].iloc[0])
        nodes = number_nodes(part["word"].tolist(), at << 40, known.value[1][at - 1:at + 1])
        return part.drop(columns="range").assign(nodes=nodes, order=(at << 32) + part.index)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in words.schema)
    return (words.withColumn("range", range_of("word")).groupBy("range")
            .applyInPandas(number, f"{schema}, nodes array<long>, order long").withColumnRenamed("order", "place"))


def entries(words: DataFrame) -> DataFrame:
    """The words under each pair of nodes ``head`` and ``tail``: with ``left_out`` 0 for no character, 1 for one, 2 for one like that before it."""
    size = F.size("heads") - 1
    letters = F.split("word", "")
    gaps = F.transform(F.sequence(F.lit(0), size), lambda i: F.struct(
        F.get("heads", i).alias("head"), F.get("tails", size - i).alias("tail"), F.lit(0).alias("left_out")))
    skips = F.get(F.transform(F.array(letters), lambda c: F.transform(F.sequence(F.lit(0), size - 1), lambda i: F.struct(
        F.get("heads", i).alias("head"), F.get("tails", size - i - 1).alias("tail"),
        F.when((i > 0) & (F.get(c, i) == F.get(c, i - 1)), 2).otherwise(1).alias("left_out")))), 0)
    return words.select("place", "n", F.inline(F.concat(gaps, skips)))


def near_words(words: DataFrame) -> DataFrame:
    """``place``, ``n_near`` and ``best`` (n and negative place) of the words that have near ones.

    Of a character that repeats, only the first counts as inserted, so each near word is met once.
    """
    member = F.struct("n", (-F.col("place")).alias("order"), "left_out")
    met = words.groupBy("head", "tail").agg(F.collect_list(member).alias("met")).where(F.size("met") > 1)

    def near(a: Column) -> Column:
        return F.filter("met", lambda b: (a["order"] != b["order"]) & (F.abs(a["left_out"] - b["left_out"]) < 2))

    each = met.select(F.inline(F.transform("met", lambda a: F.struct(a["order"].alias("order"), near(a).alias("near"))))).where(F.size("near") > 0)
    return (each.groupBy((-F.col("order")).alias("place"))
            .agg(F.sum(F.size("near")).alias("n_near"), F.max(F.array_max("near")).alias("best")))


def spelling_forms(docs: DataFrame, shortest: int = SHORTEST, least: int = LEAST, times: int = TIMES) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of every word in the texts of ``docs``.

    Words are runs of letters with A-Z as a-z, of at least ``shortest`` characters, that occur ``least`` times. A word's
    ``form`` is the most frequent of the ``n_near`` words near it (of equal ones the first in code-point order), if it
    occurs ``times`` times as often; the ``root`` is reached by following forms, and is the word itself without one.

    Null and empty texts have no words, repeated rows count again, other columns are ignored. Without words the
    result is empty.
    """
    if times <= 1:
        raise ValueError("times must be over 1, or forms could lead back to a word")
    counted = stored(count_words(docs, shortest, least), "word-counts")
    count, most = counted.agg(F.count("*"), F.max("n")).first()
    forward = stored(trie_nodes(counted, max(count, 1)).withColumnRenamed("nodes", "heads"), "trie-nodes")
    backward = trie_nodes(forward.select(F.reverse("word").alias("word"), F.col("place").alias("of")), max(count, 1))
    both = forward.join(backward.select(F.col("of").alias("place"), F.col("nodes").alias("tails")), "place")
    near = near_words(entries(both))
    form = F.when(F.col("best.n") >= times * F.col("n"), F.col("best"))
    held = stored(forward.select("place", "word", "n").join(near, "place", "left").select(
        "place", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), (-form["order"]).alias("form"), form["n"].alias("form_n")), "forms")

    # A form occurs more often than its word, so the way to the root is short; each round doubles what has been walked.
    steps = math.log(max(most or 1, 1), times)
    ways = held.where("form is not null").select("place", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps + 1))):
        further = ways.select(F.col("place").alias("root"), F.col("root").alias("next"))
        ways = stored(ways.join(further, "root", "left").select("place", F.coalesce("next", "root").alias("root")), "roots")
    names = held.select("place", "word")
    return (held.join(ways, "place", "left")
            .join(names.select(F.col("place").alias("form"), F.col("word").alias("form_word")), "form", "left")
            .join(names.select(F.col("place").alias("root"), F.col("word").alias("root_word")), "root", "left")
            .select("word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n"))
