"""Nearest vectors by a block matrix join on int8 codes, with exact distances for what survives.

Queries and vectors are dealt into blocks, and each pair of blocks is one tile of the join. In a
tile every vector is rounded to int8 codes with a scale of its own, so one integer matrix product
gives all distances between codes. How far a vector lies from its codes is known exactly; by the
triangle inequality this bounds every true distance from both sides. Only pairs whose lower bound
is within the tenth-best upper bound can be among the nearest: these are measured on the original
vectors and merged into each query's heap.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotframe.llm.shared import stored, whole_groups

NEAREST = 10
QUERY_BLOCK = 4096
VECTOR_BLOCK = 32_768
_ROWS, _COLUMNS = 256, 8192  # the part of a tile whose distances are held at once
_PAIRS = 1 << 16
_TILE = ["width", "query_block", "vector_block"]


class Codes:
    """Vectors as int8 codes: ``scale * codes`` differs from each vector by ``error`` at most."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.scale = np.abs(vectors).max(axis=1) / 127
        codes = np.rint(vectors / self.scale[:, None])
        self.error = np.linalg.norm(vectors - self.scale[:, None] * codes, axis=1)
        self.square = self.scale**2 * (codes * codes).sum(axis=1)
        self.codes = codes.astype(np.int8)


def distance_bounds(a: Codes, b: Codes, rows: slice, columns: slice) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of the distances between some vectors of ``a`` and of ``b``."""
    width = a.codes.shape[1]
    # Sums of products of int8 codes are whole numbers that this float type holds exactly.
    exact = np.float32 if width * 127**2 < 1 << 24 else np.float64
    product = a.codes[rows].astype(exact) @ b.codes[columns].astype(exact).T
    squares = a.square[rows, None] + b.square[None, columns]
    between = squares - 2 * a.scale[rows, None] * b.scale[None, columns] * product
    rounding = 1e-12 * squares
    error = a.error[rows, None] + b.error[None, columns]
    lower = np.sqrt(np.maximum(between - rounding, 0)) - error
    return lower, np.sqrt(np.maximum(between, 0) + rounding) + error


def nearest_in_tile(
    query_ids: np.ndarray, queries: np.ndarray, vector_ids: np.ndarray, vectors: np.ndarray, k: int
) -> list[list[tuple[float, int]]]:
    """The ``k`` nearest vectors of each query as (distance, id), nearest first; a query never
    finds its own id."""
    best: list[list[tuple[float, int]]] = [[] for _ in query_ids]
    if not len(query_ids) or not len(vector_ids):
        return best
    asked, known = Codes(queries), Codes(vectors)
    for top in range(0, len(query_ids), _ROWS):
        rows = slice(top, top + _ROWS)
        for left in range(0, len(vector_ids), _COLUMNS):
            columns = slice(left, left + _COLUMNS)
            lower, upper = distance_bounds(asked, known, rows, columns)
            own = query_ids[rows, None] == vector_ids[None, columns]
            lower[own] = upper[own] = np.inf
            reach = np.array([found[-1][0] if len(found) == k else np.inf for found in best[rows]])
            if upper.shape[1] >= k:
                reach = np.minimum(reach, np.partition(upper, k - 1, axis=1)[:, k - 1])
            near_rows, near_columns = np.nonzero((lower <= reach[:, None]) & ~own)
            for start in range(0, len(near_rows), _PAIRS):
                q = near_rows[start: start + _PAIRS] + top
                v = near_columns[start: start + _PAIRS] + left
                apart = np.sqrt(((queries[q] - vectors[v]) ** 2).sum(axis=1))
                order = np.lexsort((vector_ids[v], apart, q))
                q, v, apart = q[order], v[order], apart[order]
                edges = np.flatnonzero(np.diff(q, prepend=-1, append=-1))
                for a, b in zip(edges[:-1], edges[1:]):
                    new = zip(apart[a: min(b, a + k)].tolist(), vector_ids[v[a: min(b, a + k)]].tolist())
                    best[q[a]] = heapq.nsmallest(k, [*best[q[a]], *new])
    return best


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, edges in whole_groups(batches, _TILE, VECTOR_BLOCK):
            for a, b in zip(edges[:-1], edges[1:]):
                tile = table.slice(a, b - a).combine_chunks()
                width = tile["width"][0].as_py()
                rows = tile["embedding"].combine_chunks().flatten().to_numpy().astype(np.float64).reshape(-1, width)
                ids, asks = tile["vec_id"].to_numpy(), tile["asks"].to_numpy()
                found = nearest_in_tile(ids[asks], rows[asks], ids[~asks], rows[~asks], k)
                flat = [(q, v, d) for q, near in zip(ids[asks].tolist(), found) for d, v in near]
                if flat:
                    q, v, d = zip(*flat)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(q, pa.int64()), pa.array(v, pa.int64()), pa.array(d, pa.float64())], ["query_id", "vec_id", "score"]
                    )

    return run


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the vectors that can be compared: not null, empty or zero,
    and finite throughout. An id that occurs more than once keeps its smallest vector."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))) & ~F.isnan(x))
    usable = F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    return vectors.filter(usable).groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(F.min("embedding").alias("embedding"))


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int = NEAREST) -> DataFrame:
    """The ``k`` nearest of ``vectors`` for every query by Euclidean distance, ties by smaller id.

    Both tables have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score``, the distance. A query is not compared with the vector of its own id, nor with
    vectors of another length. Vectors that are null, empty, zero or not finite take no part. Every
    pair of blocks is compared, so the result is exact; each query leaves a tile with ``k`` rows.
    """
    asked, known = stored(usable_vectors(queries), "queries"), stored(usable_vectors(vectors), "vectors")
    query_blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    vector_blocks = max(1, -(-known.count() // VECTOR_BLOCK))

    def block(blocks: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")

    def every(blocks: int):
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    columns = [F.size("embedding").alias("width"), "vec_id", "embedding"]
    tiles = asked.select(
        *columns, F.lit(True).alias("asks"), block(query_blocks).alias("query_block"), every(vector_blocks).alias("vector_block")
    ).unionByName(known.select(
        *columns, F.lit(False).alias("asks"), block(vector_blocks).alias("vector_block"), every(query_blocks).alias("query_block")
    ))
    found = (
        tiles.repartition(*_TILE).sortWithinPartitions(*_TILE)
        .mapInArrow(_search(k), "query_id bigint, vec_id bigint, score double")
    )
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest of all embeddings for every embedding whose id is divisible by 100."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest_vectors(vectors.filter(F.col("vec_id") % 100 == 0), vectors)
