"""Shuffling a corpus into shards: a two-pass external shuffle.

The first pass scatters rows over buckets by a seeded hash; the number of buckets
follows the corpus, so that each fits in a task's memory. The second pass takes one
bucket at a time, permutes it with Spark's ``shuffle`` (a Fisher-Yates shuffle) and
lays the buckets end to end. Shards are equal stretches of that line, and each task
writes its buckets straight into the folders of the shards they fall in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scour.llm.tables import other_columns, read_table, stored, whole_text
from scour.session import new_work_path

BUCKET_BYTES = 8 << 20
BUCKETS_A_TASK = 4
SHARDS = 40


def row_bytes(docs: DataFrame) -> Column:
    """Bytes of a row's strings, and 16 for the rest."""
    texts = [F.coalesce(F.octet_length(docs[f"`{c}`"]), F.lit(0)).cast("long") for c, t in docs.dtypes if t == "string"]
    return sum(texts, F.lit(16).cast("long"))


def shuffle_into_shards(docs: DataFrame, shards: int = SHARDS, seed: int = 7,
                        bucket_bytes: int = BUCKET_BYTES, name_columns: list[str] | None = None) -> DataFrame:
    """All rows and columns of ``docs``, with ``shard`` (from 0) and ``slot`` in the shard.

    Shards hold equally many rows, or one more. ``name_columns`` tell rows apart for
    the scattering (default: all); rows equal in them share a bucket. Nulls hash like
    any value, an empty table gives no rows, and input columns named ``shard`` or
    ``slot`` are replaced. The same table, seed and ``bucket_bytes`` give the same
    order again. A task takes four buckets at most, at any size of the table.
    """
    total = docs.agg(F.sum(row_bytes(docs))).first()[0] or 0
    buckets = max(1, -(-total // bucket_bytes))
    names = [F.col(f"`{c}`") for c in name_columns or docs.columns]
    mark = F.xxhash64(F.lit(seed), *names)
    scattered = docs.select(F.pmod(mark, F.lit(buckets)).cast("int").alias("bucket"), mark.alias("mark"),
                            F.struct(*other_columns(docs, "shard", "slot")).alias("row"))
    # One row for each bucket: where its rows begin in the whole line, and the line's length. Stored, so that
    # Spark knows its size when it plans the join and needn't shuffle the buckets again.
    line = Window.orderBy("bucket")
    places = stored(scattered.groupBy("bucket").agg(F.count("*").alias("rows"))
                    .select("bucket", (F.sum("rows").over(line) - F.col("rows")).alias("begin"),
                            F.sum("rows").over(Window.partitionBy()).alias("total")), "places")
    # Buckets are dealt to tasks in turn. Rows arrive in any order: sorting by hash first makes the permutation repeatable.
    held = (scattered.repartitionById(-(-buckets // BUCKETS_A_TASK), F.col("bucket")).groupBy("bucket")
            .agg(F.sort_array(F.collect_list(F.struct("mark", "row"))).alias("rows"))
            .sortWithinPartitions("bucket")
            .select("bucket", F.shuffle("rows", F.lit(seed)).alias("rows")))
    return (held.join(places, "bucket")
            .select("begin", "total", F.posexplode("rows").alias("at", "held"))
            .select("held.row", "total", (F.col("begin") + F.col("at")).alias("place"))
            .withColumn("shard", F.expr(f"place * {shards} div total"))
            .select("row.*", F.col("shard").cast("int").alias("shard"),
                    F.expr(f"place - (shard * total + {shards - 1}) div {shards}").alias("slot")))


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write one folder for each shard to the new folder ``path``, and return the table read from there.

    A shard's files hold stretches of it, each in order of its slots, so no task has to write a whole shard.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return sharded.sparkSession.read.schema(sharded.schema).parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the whole corpus, shuffled, to 40 shards and read them back: where each document lies."""
    sharded = shuffle_into_shards(read_table(spark, folder, "documents"), name_columns=["doc_id", "text"])
    docs = write_shards(sharded, new_work_path(spark, "shards"))
    text = whole_text(docs)
    return docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"),
                       "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
