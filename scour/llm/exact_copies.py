"""Exact deduplication as a stream with keyed state on disk.

Documents stream past state that never expires. For each digest of a text without its
white space, the state keeps the document to stay so far, where its content lies, and
how many there are. A text whose digest was seen before is a hit; for hits the full
texts are compared, so that no two different texts ever count as equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scour.llm.tables import ROW, chosen_rows, keyed, read_table, stored, whole_text
from scour.session import new_work_path

# State on local disk, its changes in the checkpoint. Each partition has a store of its own, so none reserves disk ahead.
STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
FILES_PER_BATCH = 1000


def squeezed(docs: DataFrame) -> Column:
    """The text without any ASCII white space."""
    return F.regexp_replace(whole_text(docs), r"[\x20\x09-\x0D]+", "")


def fingerprints(docs: DataFrame) -> DataFrame:
    """``digest``, ``chars`` (of the whole text), ``doc_id`` and ``locator`` (its file) of each document.

    Works on batch and streaming tables.
    """
    return docs.select(F.sha2(squeezed(docs).cast("binary"), 256).alias("digest"), F.length(whole_text(docs)).alias("chars"),
                       docs["doc_id"].cast("long").alias("doc_id"), F.input_file_name().alias("locator"))


def watch_copies(arriving: DataFrame, out: str, checkpoint: str) -> None:
    """Take all of the stream ``arriving`` (:func:`fingerprints`) into the state; write what changed to ``out``.

    Each micro-batch writes the new state of the digests it touched to a folder of its
    own, again if it is repeated after a stop; the latest for a digest holds.
    """
    # The most code points win, then the smallest doc_id; rows without one come last.
    merit = F.struct("chars", F.col("doc_id").isNotNull(), -F.col("doc_id"))
    groups = arriving.groupBy("digest").agg(F.max_by(F.struct("doc_id", "locator"), merit).alias("keep"),
                                            F.count("*").alias("group_size"))

    def write(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={number}")

    query = (groups.writeStream.outputMode("update").foreachBatch(write)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def copy_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``digest``, ``keep_id``, ``group_size`` and ``kept`` for each row of ``docs``.

    Null and empty texts are equal. Of equal texts the one with the most code points
    stays, then the smallest ``doc_id``; of rows that repeat that one's text and
    ``doc_id``, all count as kept. Raises an error if two different texts share a digest.
    """
    spark = docs.sparkSession
    prints = stored(fingerprints(docs), "fingerprints")
    session = spark.newSession()
    for key, value in {**STATE, "spark.sql.shuffle.partitions": spark.conf.get("spark.sql.shuffle.partitions")}.items():
        session.conf.set(key, value)
    out = new_work_path(spark, "copy-groups")
    arriving = (session.readStream.schema(prints.schema).option("maxFilesPerTrigger", FILES_PER_BATCH)
                .parquet(prints.inputFiles()[0].rpartition("/")[0]))
    watch_copies(arriving, out, new_work_path(spark, "copy-state"))
    groups = (spark.read.schema("digest string, keep struct<doc_id: long, locator: string>, group_size long, batch int")
              .parquet(out).groupBy("digest").agg(F.max_by(F.struct("keep", "group_size"), "batch").alias("last"))
              .select("digest", "last.*"))
    check_hits(docs)
    keep_id = F.col("keep.doc_id")
    return (prints.join(groups, "digest")
            .select("doc_id", "digest", keep_id.alias("keep_id"), "group_size",
                    F.col("doc_id").eqNullSafe(keep_id).alias("kept")))


def check_hits(docs: DataFrame) -> None:
    """Compare the full texts of documents that share a digest; raise an error if any differ."""
    text = squeezed(docs)
    same = (docs.select(text.alias("text")).groupBy(F.sha2(F.col("text").cast("binary"), 256).alias("digest"))
            .agg((F.min("text") == F.max("text")).alias("same")))
    if same.where("not same").take(1):
        raise ValueError("different texts share a SHA-256 digest")


def without_copies(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each different text, with all its columns, whether or not ids repeat or are missing."""
    docs = keyed(docs, "rows-with-copies")
    groups = copy_groups(docs.select(F.col(ROW).alias("doc_id"), "text"))
    return chosen_rows(docs, groups, "digest", F.length(whole_text(docs)))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, which one of those with the same text stays."""
    groups = copy_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
