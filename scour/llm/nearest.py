"""Exact top-k search by inner product with a pivot-distance index.

One more coordinate gives all vectors the same length, so that a larger inner product is a
smaller distance. The index keys each vector by its nearest pivot and its distance from it.
Sorted by that key, vectors form rings around their pivots.

The vectors are dealt into parts of bounded size, each held by one task, and the queries go
past every part. A query takes the rings of a part in order of the least distance that the
triangle inequality allows, and skips those that cannot hold anything better than its k-th
result there. The best of all parts are its results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scour.llm.tables import read_table, stored

SCALE = 64
TOP = 20
PIVOTS = 32  # vectors taken as pivots, chosen by a hash of their id
RING = 1024  # vectors of a ring, at most
QUERIES = 256  # searched together
PART = 64 * 2 ** 20  # bytes of vectors that one task holds


def _quantise(scale: int):
    def quantise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for name, vector in zip(batch.column("vec_id").to_pylist(), batch.column("vector")):
                values = vector.values.to_numpy(zero_copy_only=False).astype(np.float64) if vector.is_valid else np.zeros(0)
                if name is not None and len(values) and np.isfinite(values).all():
                    whole = np.floor(scale * values)
                    rows.append((name, len(whole), float(whole @ whole), whole.tobytes()))
            yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=["vec_id", "size", "square", "vector"]), SCHEMA, preserve_index=False)
    return quantise


SCHEMA = pa.schema([("vec_id", pa.int64()), ("size", pa.int32()), ("square", pa.float64()), ("vector", pa.binary())])


def distances(vectors: np.ndarray, pivots: np.ndarray, longest: float, query: bool = False) -> np.ndarray:
    """From each vector to each pivot, once all but queries have the squared length ``longest``."""
    more = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(longest - (vectors ** 2).sum(axis=1), 0))
    pivot_more = np.sqrt(np.maximum(longest - (pivots ** 2).sum(axis=1), 0))
    squares = (vectors ** 2).sum(axis=1) + more ** 2
    return np.sqrt(np.maximum(squares[:, None] + longest - 2 * (vectors @ pivots.T + np.outer(more, pivot_more)), 0))


def _matrix(vectors, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), np.float64).reshape(-1, size)


def _key(pivots: dict[int, np.ndarray], longest: float):
    def key(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for size, part in frame.groupby("size"):
                away = distances(_matrix(part["vector"], size), pivots.get(size, np.zeros((1, size))), longest)
                yield part.assign(pivot=away.argmin(axis=1).astype(np.int32), distance=away.min(axis=1))[["vec_id", "size", "pivot", "distance", "vector"]]
    return key


def _rings(part: pd.DataFrame) -> pd.DataFrame:
    """Vectors of one length, sorted by pivot and distance, as rings."""
    rows = []
    for pivot, near in part.groupby("pivot"):
        for i in range(0, len(near), RING):
            ring = near.iloc[i:i + RING]
            rows.append((pivot, ring["distance"].min(), ring["distance"].max(), ring["vec_id"].to_numpy(), b"".join(ring["vector"])))
    return pd.DataFrame(rows, columns=["pivot", "near", "far", "ids", "vectors"])


def _search_part(pivots: dict[int, np.ndarray], longest: float, top: int):
    """Searches the vectors of a part, which come first, for the queries that follow them."""
    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, rings = [], None
        for frame in frames:
            asked = frame["place"] >= 0
            if not asked.all():
                held.append(frame[~asked])
            if not asked.any():
                continue
            if rings is None:
                rings = {size: _rings(part) for size, part in pd.concat(held).groupby("size")} if held else {}
                held.clear()
            for size, part in frame[asked].groupby("size"):
                for i in range(0, len(part) if size in rings else 0, QUERIES):
                    block = part.iloc[i:i + QUERIES]
                    ids, places = block["vec_id"].to_numpy(np.int64), block["place"].to_numpy(np.int64)
                    table = search(rings[size], _matrix(block["vector"], size), ids, pivots.get(size, np.zeros((1, size))), longest, top)
                    yield table.assign(place=places[table["query"]], query_id=ids[table["query"]])[["place", "query_id", "vec_id", "score"]]
    return find


def search(rings: pd.DataFrame, queries: np.ndarray, query_ids: np.ndarray, pivots: np.ndarray, longest: float, top: int) -> pd.DataFrame:
    """``query`` (its place), ``vec_id`` and ``score`` of each query's ``top`` best vectors among ``rings``."""
    size = queries.shape[1]
    squares = (queries ** 2).sum(axis=1)
    away = distances(queries, pivots, longest, query=True)[:, rings["pivot"]]
    least = np.maximum(np.maximum(rings["near"].to_numpy() - away, away - rings["far"].to_numpy()), 0)
    # The largest inner product at that distance; the margin covers rounding.
    most = (squares[:, None] + longest - least ** 2) / 2 + 1e-6 * (1 + squares[:, None] + longest)
    limit = np.full(len(queries), -1e300)
    places, names, values = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    for ring in np.argsort(least.mean(axis=0), kind="stable"):
        open_ = np.flatnonzero(most[:, ring] >= limit)
        if not len(open_):
            continue
        ids = rings["ids"].iloc[ring]
        scores = queries[open_] @ _matrix([rings["vectors"].iloc[ring]], size).T
        own = np.flatnonzero(np.isin(ids, query_ids))
        scores[:, own] = np.where(ids[own] == query_ids[open_, None], -np.inf, scores[:, own])
        good = scores >= limit[open_, None]
        if len(ids) > top and good.sum() > 2 * top * len(open_):
            limit[open_] = np.maximum(limit[open_], np.partition(scores, -top, axis=1)[:, -top])
            good = scores >= limit[open_, None]
        row, column = np.divmod(np.flatnonzero(good), len(ids))
        if not len(row):
            continue
        places, names, values = np.append(places, open_[row]), np.append(names, ids[column]), np.append(values, scores[row, column])
        order = np.lexsort((names, -values, places))
        starts = np.searchsorted(places[order], np.arange(len(queries)))
        rank = np.arange(len(order)) - starts[places[order]]
        places, names, values = (part[order[rank < top]] for part in (places, names, values))
        ends = np.cumsum(held := np.bincount(places, minlength=len(queries)))
        limit[held == top] = np.maximum(limit[held == top], values[ends[held == top] - 1])
    return pd.DataFrame({"query": places, "vec_id": names, "score": values.astype(np.int64)})


def nearest(vectors: DataFrame, queries: DataFrame, top: int = TOP, scale: int = SCALE) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``: the ``top`` rows of ``vectors`` for each row of ``queries``.

    Both have ``vec_id`` and ``vector``. Components count as floor(scale * x); the score is their inner
    product, exact up to 2 ** 53, and ties go to the smaller ``vec_id``. A row is never its own result, nor
    is one with the query's id. Vectors that are null, empty, or hold null or non-finite components take
    no part, nor do rows without an id; vectors of different lengths are never compared.
    """
    schema = "vec_id long, size int, square double, vector binary"
    held = stored(vectors.select("vec_id", "vector").mapInArrow(_quantise(scale), schema), "vectors")
    longest, count, width = held.agg(F.max("square"), F.count("*"), F.sum(F.octet_length("vector"))).first()
    longest = longest or 0.0
    chosen = held.select("size", "vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).toPandas().drop_duplicates()
    pivots = {size: _matrix(part["vector"], size) for size, part in chosen.groupby("size")}
    # Small tables are dealt to all cores too, but not in parts of less than a ring.
    parts = max(1, -(-(width or 0) // PART), min(held.sparkSession.sparkContext.defaultParallelism, count // RING))
    key, keyed = _key(pivots, longest), "vec_id long, size int, pivot int, distance double, vector binary"
    asked = stored(queries.select("vec_id", "vector").mapInArrow(_quantise(scale), schema).mapInPandas(key, keyed)
                   .withColumn("place", F.monotonically_increasing_id()), "queries")
    part = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    rows = (held.mapInPandas(key, keyed).select("*", F.lit(-1).cast("long").alias("place"), part.alias("part"))
            .unionByName(asked.select("*", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))))
    found = (rows.repartitionById(parts, "part").sortWithinPartitions(F.col("place") >= 0, "size", "pivot", "distance")
             .mapInPandas(_search_part(pivots, longest, top), "place long, query_id long, vec_id long, score long"))
    ranking = Window.partitionBy("place").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(ranking)).where(F.col("rank") <= top)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of each one whose id is divisible by 20."""
    vectors = read_table(spark, folder, "embeddings").select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"))
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
