"""Token ids of a corpus in compressed bit-shuffled files.

The ids of documents in order of ``doc_id`` are cut into blocks of a fixed size. Each
block's 4-byte ids are transposed into byte planes (all first bytes, all second bytes, ...),
which are alike within themselves, and every plane is compressed with zstandard.

A chunk holds whole documents: their ids and lengths, and the planes of their blocks. An
index has a row for each chunk, with the number of ids before it. Chunks are rows of Parquet
files, so Spark commits, retries and reads them on any store.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scour.llm.tables import read_table
from scour.llm.words import KnownIds, piece_hashes, text_bytes, text_parts
from scour.session import new_work_path

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
BLOCK_IDS = 1 << 16
JOINED = 200  # unknown pieces encoded in one call
# White space that takes several bytes; texts with it are encoded in one piece.
WIDE_BLANK = re.compile("[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")


class PieceEncoder:
    """Token ids of whole texts by a byte-level BPE of the tokenizers library.

    None of its tokens goes on over a blank that follows another character, so texts are cut there. Each
    piece is encoded once and its ids are kept.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.lengths = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, i in self.tokenizer.get_vocab().items():
            self.lengths[i] = len(token)  # one character for each byte
        self.known = KnownIds()

    def learn(self, data: np.ndarray, names: np.ndarray, starts: np.ndarray, stops: np.ndarray, whole: np.ndarray) -> None:
        """Encode the pieces of ``data`` from ``starts`` to ``stops``, and keep their ids under ``names``.

        Pieces that begin with one blank and end with none are encoded many at a time, the others (and ``whole``) alone.
        """
        second = data[np.minimum(starts + 1, len(data) - 1)]
        joined = ~whole & (data[starts] == 32) & (stops - starts > 1) & ~is_blank(second) & ~is_blank(data[stops - 1])
        alone = [np.flatnonzero(~joined)]
        joined = np.flatnonzero(joined)
        texts, kept = [], []
        for i in range(0, len(joined), JOINED):
            some = joined[i:i + JOINED]
            text = b"".join([data[a:b].tobytes() for a, b in zip(starts[some].tolist(), stops[some].tolist())]).decode()
            if any(s in text for s in self.special):
                alone.append(some)
            else:
                texts.append(text)
                kept.append(some)
        if texts:
            kept = np.concatenate(kept)
            ids = np.concatenate([np.array(e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)])
            # A piece's last token ends where its bytes do.
            ends = np.searchsorted(np.cumsum(self.lengths[ids]), np.cumsum(stops[kept] - starts[kept])) + 1
            self.known.add(names[kept], ids, np.diff(ends, prepend=0))
        alone = np.concatenate(alone)
        if len(alone):
            pieces = [data[starts[i]:stops[i]].tobytes().decode() for i in alone]
            found = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
            self.known.add(names[alone], np.array([i for f in found for i in f], np.int64), np.array([len(f) for f in found]))

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, ``end`` after each, and where each text's begin and the last one's end."""
        data, edges = text_bytes(texts)
        cut = data == 32
        cut[1:] &= ~is_blank(data[:-1])
        whole = np.zeros(len(data), bool)
        for i in np.flatnonzero(np.diff(edges)).tolist():
            text = texts[i].as_py()
            if not text.isascii() and WIDE_BLANK.search(text):
                cut[edges[i]:edges[i + 1]] = False
                whole[edges[i]] = True
            cut[edges[i]] = True
        starts = np.flatnonzero(cut)
        names = piece_hashes(data, starts)
        new = self.known.missing(names)
        if len(new):
            stops = np.append(starts[1:], len(data))
            self.learn(data, names[new], starts[new], stops[new], whole[starts[new]])
        ids, pieces = self.known.ids(names)
        begins = pieces[np.searchsorted(starts, edges)]
        return np.insert(ids, begins[1:], end), begins + np.arange(len(begins))


def is_blank(data: np.ndarray) -> np.ndarray:
    """Which bytes are ASCII white space."""
    return (data == 32) | ((data >= 9) & (data <= 13))


_encoders: dict[str, PieceEncoder] = {}


def encoder(path: str) -> PieceEncoder:
    """The encoder of this Python worker, which keeps its pieces from task to task."""
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]


def to_planes(ids: np.ndarray, block: int = BLOCK_IDS) -> list[list[bytes]]:
    """The compressed byte planes of each block of ``ids``."""
    press = zstandard.ZstdCompressor(level=1)
    blocks = [ids[i:i + block].astype("<u4") for i in range(0, len(ids), block)]
    return [[press.compress(np.ascontiguousarray(plane).tobytes()) for plane in b.view(np.uint8).reshape(-1, 4).T] for b in blocks]


def from_planes(planes: list[list[bytes]]) -> np.ndarray:
    """The ids that :func:`to_planes` was given."""
    unpress = zstandard.ZstdDecompressor()
    blocks = [np.array([np.frombuffer(unpress.decompress(p), np.uint8) for p in b]).T for b in planes]
    return np.concatenate([np.ascontiguousarray(b).view("<u4").ravel() for b in blocks] or [np.zeros(0, "<u4")])


CHUNK = pa.schema([("part", pa.int32()), ("chunk", pa.int32()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                   ("lengths", pa.list_(pa.int64())), ("planes", pa.list_(pa.list_(pa.binary())))])


def _pack(path: str, end: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId()
        for chunk, part in enumerate(text_parts(batches, size=1 << 20)):
            ids, begins = encoder(path).encode(part.column("text"), end)
            row = {"part": number, "chunk": chunk, "n_ids": len(ids), "doc_ids": part.column("doc_id").to_pylist(),
                   "lengths": np.diff(begins).tolist(), "planes": to_planes(ids)}
            yield pa.RecordBatch.from_pylist([row], CHUNK)
    return pack


def write_ids(docs: DataFrame, path: str, tokenizer: str, end: int = END_ID) -> None:
    """Write the ids of all texts of ``docs``, each with ``end`` after it, in order of ``doc_id`` to the folder ``path``.

    ``tokenizer`` is the path of a byte-level BPE of the tokenizers library, found on every machine.
    Null texts are empty, rows without a ``doc_id`` come first, and rows that repeat one in any order.
    """
    ordered = (docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    chunks = ordered.mapInArrow(_pack(tokenizer, end), "part int, chunk int, n_ids long, doc_ids array<long>, "
                                "lengths array<long>, planes array<array<binary>>")
    chunks.write.option("compression", "uncompressed").parquet(f"{path}/chunks")
    sizes = read_chunks(docs.sparkSession, path).select("part", "chunk", "n_ids")
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("ids"))
    # One row for each part goes through one task; chunks are summed up part by part.
    parts = parts.select("part", (F.sum("ids").over(Window.orderBy("part")) - F.col("ids")).alias("before"))
    inside = F.sum("n_ids").over(Window.partitionBy("part").orderBy("chunk")) - F.col("n_ids")
    index = sizes.withColumn("inside", inside).join(parts, "part")
    index.select("part", "chunk", (F.col("before") + F.col("inside")).alias("start")).write.parquet(f"{path}/index")


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path}/chunks")


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            one = {c: batch.column(c)[row].as_py() for c in ("start", "doc_ids", "lengths", "planes")}
            ends = np.cumsum(one["lengths"])
            begins = ends - one["lengths"]
            yield pa.RecordBatch.from_arrays(
                [pa.array(one["doc_ids"], pa.int64()), pa.array(begins + one["start"]),
                 pa.ListArray.from_arrays(pa.array(np.append(begins, ends[-1]), pa.int32()), pa.array(from_planes(one["planes"]).astype(np.int32)))],
                ["doc_id", "start", "ids"])


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (the ids of all documents before) and ``ids`` of each document written to ``path``."""
    index = spark.read.parquet(f"{path}/index")
    return (read_chunks(spark, path).join(index, ["part", "chunk"]).select("start", "doc_ids", "lengths", "planes")
            .mapInArrow(_unpack, "doc_id long, start long, ids array<int>"))


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("ids")
        edges, values = ids.offsets.to_numpy(), ids.values.to_numpy().astype("<u4")
        sums = [zlib.crc32(values[a:b]) for a, b in zip(edges[:-1], edges[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("start"), pa.array(np.diff(edges).astype(np.int64)),
                                          pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])


def document_ids(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents' ids to new files and read them back: where each lies, and its ids' checksum."""
    path = new_work_path(spark, "ids")
    write_ids(read_table(spark, folder, "documents"), path, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER))
    return read_ids(spark, path).mapInArrow(_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
