"""Mixing sources to target weights by weighted sampling without replacement.

Each document draws an exponential key divided by its quality weight (Efraimidis and
Spirakis); the smallest keys of a source come first. A source's target is met by
complete passes over it, then by the documents that come first, up to the rest.

No source is sorted as a whole. Keys fall into a fixed number of bins, whose sums show
in which bin the rest ends; only that bin is sorted. Texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scour.llm.tables import WORD, other_columns, read_table, stored, whole_text

BINS = 4096
WEIGHTS = (5, 2, 1)
MOST_EPOCHS = 3


def word_count(docs: DataFrame) -> Column:
    return F.regexp_count(whole_text(docs), F.lit(WORD)).cast("long")


def quality_weight(docs: DataFrame) -> Column:
    """From 0.1 to 1: less, the more of a text is made of marks that prose rarely has."""
    marks = F.regexp_count(whole_text(docs), F.lit(r"[!#$%&*|<>{}]"))
    return F.greatest(F.lit(0.1), 1 - 5 * marks / F.greatest(F.length(whole_text(docs)), F.lit(1)))


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_EPOCHS) -> DataFrame:
    """``target`` for each row of ``sizes`` (source, source_size): the total, shared by weight.

    ``weights`` repeat over the sources in code-point order, null last. No target exceeds
    ``most`` times its source; what is over goes to the others by weight. With the
    sources in order of the level at which they fill, one running sum finds the level
    at which all is placed.
    """
    ordered = sizes.withColumn("n", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("n") - 1) % len(weights) + 1).cast("int"))
    weighed = ordered.select("source", "source_size", weight.alias("weight"),
                             (most * F.col("source_size")).cast("double").alias("cap"))
    every = Window.partitionBy()
    rising = Window.orderBy(F.col("cap") / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(rising), F.lit(0.0)))
             / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(rising), F.lit(0.0))))
    # Levels rise up to the first source that stays under its cap, and fall after it.
    levelled = weighed.withColumn("level", level)
    final = F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(every)
    return (levelled.withColumn("final", F.coalesce(final, F.lit(float("inf"))))
            .select("source", "source_size", F.least(F.col("cap"), F.col("final") * F.col("weight")).alias("target")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_EPOCHS, seed: int = 11,
                size: Column | None = None, quality: Column | None = None) -> DataFrame:
    """All rows of ``docs`` with ``size``, ``source_size``, ``target`` and ``copies``.

    ``copies`` says how often the mix takes a document: each complete pass over its
    source, and one more if its key is among the first. Documents are taken whole; a
    source misses its target by half of one document at most. Null texts have size 0, null is a
    source of its own, input columns of the four names are replaced, and rows alike in
    ``doc_id`` and ``text`` are drawn together. Reruns draw the same documents.
    """
    size = word_count(docs) if size is None else size
    quality = quality_weight(docs) if quality is None else quality
    draw = F.xxhash64(F.lit(seed), docs["doc_id"], docs["text"])
    uniform = (F.shiftrightunsigned(draw, 11) + 0.5) / float(1 << 53)
    key = -F.log(uniform) / quality
    measured = docs.select(docs["source"].alias("source"), size.alias("size"), F.struct(key.alias("key"), draw.alias("draw")).alias("place"))
    measured = stored(measured.withColumn("bin", F.floor(BINS * (1 - F.exp(-F.col("place.key")))).cast("int")), "mix-keys")

    bins = measured.groupBy("source", "bin").agg(F.sum("size").alias("bin_size"))
    targets = source_targets(bins.groupBy("source").agg(F.sum("bin_size").alias("source_size")), weights, most)
    rest = F.when(F.col("source_size") > 0, F.col("target") - F.col("epochs") * F.col("source_size")).otherwise(0.0)
    targets = stored(
        targets.withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                           .otherwise(0)).withColumn("rest", rest), "mix-targets")
    before = F.sum("bin_size").over(Window.partitionBy("source").orderBy("bin")) - F.col("bin_size")
    edge = (bins.withColumn("before", before).withColumnRenamed("source", "of")
            .join(targets, F.col("of").eqNullSafe(F.col("source")))
            .where("before <= rest and rest < before + bin_size")
            .select("of", F.col("bin").alias("edge"), (F.col("rest") - F.col("before")).alias("left")))
    # Only the rows of the bins in which a source's rest ends are sorted.
    run = F.sum("size").over(Window.partitionBy("source").orderBy("place").rowsBetween(Window.unboundedPreceding, 0))
    cut = (measured.join(edge, F.col("source").eqNullSafe(F.col("of")) & (F.col("bin") == F.col("edge")))
           .withColumn("run", run).where(F.col("run") - F.col("size") / 2 <= F.col("left"))
           .groupBy("source").agg(F.max("place").alias("last")).withColumnRenamed("source", "cut_of"))
    plan = (targets.join(edge, F.col("source").eqNullSafe(F.col("of")), "left")
            .join(cut, F.col("source").eqNullSafe(F.col("cut_of")), "left")
            .select(F.struct("source", "source_size", "target", "epochs", "edge", "last").alias("plan")))
    plan = stored(plan, "mix-plan")
    kept = other_columns(docs, "size", "source_size", "target", "copies")
    drawn = docs.select(F.struct(*kept).alias("row"), docs["source"].alias("source"), size.alias("size"),
                        F.struct(key.alias("key"), draw.alias("draw")).alias("place"))
    drawn = drawn.withColumn("bin", F.floor(BINS * (1 - F.exp(-F.col("place.key")))).cast("int"))
    first = (F.col("bin") < F.col("plan.edge")) | ((F.col("bin") == F.col("plan.edge")) & (F.col("place") <= F.col("plan.last")))
    return (drawn.join(plan, F.col("source").eqNullSafe(F.col("plan.source")))
            .select("row.*", "size", "plan.source_size", "plan.target",
                    (F.col("plan.epochs") + F.coalesce(first, F.lit(False)).cast("long")).alias("copies")))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it is taken, with its own columns."""
    mixed = mix_sources(docs).where("copies > 0")
    again = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("pass")
    return mixed.select(F.struct(*[mixed[f"`{c}`"] for c in docs.columns]).alias("row"), again).select("row.*")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources, weighted 5, 2, 1 in turn, takes."""
    mixed = mix_sources(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
