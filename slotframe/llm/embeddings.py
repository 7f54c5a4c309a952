"""Near-duplicate vectors by cross-polytope hashing, with exact cosines inside buckets.

Each vector is turned by fast Hadamard rotations with random signs; the largest coordinate
and its sign name a corner of the cross-polytope. Two corners make a bucket. Every table also
probes the bucket of the second-largest coordinate where the choice was closest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotframe.llm.shared import Forest, _splitmix, components, part_counts, split_blocks, stored, whole_groups

MIN_COSINE = 0.98
TABLES = 8
BLOCK_ROWS = 2048
_SEED = 20


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the width is a power of two."""
    n, width = rows.shape
    step = 1
    while step < width:
        pairs = rows.reshape(n, width // (2 * step), 2, step)
        rows = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2).reshape(n, width)
        step *= 2
    return rows


def bucket_codes(vectors: np.ndarray, tables: int = TABLES) -> np.ndarray:
    """Bucket numbers of unit vectors: for each table the main bucket, then the probe."""
    n, size = vectors.shape
    width = 1 << max(1, (size - 1).bit_length())
    padded = np.zeros((n, width))
    padded[:, :size] = vectors
    random = np.random.default_rng(_SEED)
    rows, out = np.arange(n), []
    for table in range(tables):
        corners, seconds, gaps = [], [], []
        for _ in range(2):
            turned = padded
            for signs in random.choice((-1.0, 1.0), (3, width)):
                turned = hadamard(turned * signs)
            large = np.abs(turned)
            best = large.argmax(axis=1)
            top = large[rows, best]
            large[rows, best] = -1
            second = large.argmax(axis=1)
            gaps.append((top - large[rows, second]) / top)
            corners.append(2 * best + (turned[rows, best] < 0))
            seconds.append(2 * second + (turned[rows, second] < 0))
        first = gaps[0] < gaps[1]
        probe = np.where(first, seconds[0], corners[0]), np.where(first, corners[1], seconds[1])
        for a, b in (corners, probe):
            out.append((table * 2 * width + a) * 2 * width + b)
    return np.stack(out, axis=1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors in double precision, scaled to length one."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # keeps squares finite
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _place(tables: int):
    """One narrow row per vector and bucket; a bucket belongs to one label and one vector length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["embedding"].value_lengths().to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                vectors = part["embedding"].flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
                codes = bucket_codes(_unit(vectors), tables).astype(np.uint64)
                label = _splitmix(part["label"].cast(pa.int64()).to_numpy().view(np.uint64) + np.uint64(int(size) << 40))
                codes = _splitmix(codes ^ label[:, None]).view(np.int64)
                items = np.repeat(part["item"].to_numpy(), codes.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(items), pa.array(codes.ravel())], ["item", "bucket"])

    return run


def _link(least: float):
    """Exact cosines inside each block. A pair that shares several buckets counts only in the
    first of them. Emits per vector its links and the smallest vector it is tied to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, edges in whole_groups(batches, ["bucket", "low", "high"], 8192):
            bucket, item, copies, part, low, high = (table[c].to_numpy() for c in ("bucket", "item", "copies", "part", "low", "high"))
            lists = pa.concat_arrays(table["buckets"].chunks)
            counts = lists.value_lengths().to_numpy()
            buckets = np.zeros((len(table), counts.max()), np.int64)  # in order, so filling comes after all shared ones
            buckets[np.arange(counts.max()) < counts[:, None]] = lists.flatten().to_numpy()
            vectors = pa.concat_arrays(table["embedding"].chunks)
            ends = np.concatenate(([0], np.cumsum(vectors.value_lengths().to_numpy(), dtype=np.int64)))
            values = vectors.flatten().to_numpy(zero_copy_only=False)
            links, forest = np.zeros(len(table), np.int64), Forest()
            for a, b in zip(edges[:-1], edges[1:]):
                units = _unit(values[ends[a]: ends[b]].reshape(b - a, -1))
                left = np.flatnonzero(part[a:b] == low[a])
                right = np.flatnonzero(part[a:b] == high[a])
                for i in range(0, len(left), 256):
                    rows = left[i: i + 256]
                    x, y = np.nonzero(units[rows] @ units[right].T >= least)
                    x, y = rows[x] + a, right[y] + a
                    if low[a] == high[a]:
                        x, y = x[x < y], y[x < y]
                    for j in range(0, len(x), 1 << 16):
                        p, q = x[j: j + (1 << 16)], y[j: j + (1 << 16)]
                        shared = (buckets[p][:, :, None] == buckets[q][:, None, :]).any(axis=2)
                        mine = buckets[p, shared.argmax(axis=1)] == bucket[a]
                        p, q = p[mine], q[mine]
                        np.add.at(links, p, copies[q])
                        np.add.at(links, q, copies[p])
                        ties = np.unique(np.stack((np.maximum(item[p], item[q]), np.minimum(item[p], item[q]))), axis=1)
                        for u, v in ties.T.tolist():
                            forest.join(u, v)
            linked = np.flatnonzero(links)
            if len(linked):
                roots = [forest.root(i) for i in item[linked].tolist()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(item[linked]), pa.array(links[linked]), pa.array(roots, pa.int64())], ["item", "links", "root"]
                )

    return run


def near_vectors(embeddings: DataFrame, least: float = MIN_COSINE, tables: int = TABLES) -> DataFrame:
    """Links between vectors with the same label and a cosine of at least ``least``.

    Returns per row ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id``
    (smallest vec_id reachable) and ``kept``. Equal vectors are compared once and counted as
    often as they occur. Vectors that are null, empty, zero or not finite, and those without
    label, link with nothing.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))) & ~F.isnan(x))
    valid = F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    keys = [F.xxhash64("label", "embedding").alias("key"), F.hash("embedding", "label").alias("key2")]
    rows = embeddings.select("vec_id", "label", "embedding")
    distinct = rows.filter(valid & F.col("vec_id").isNotNull()).groupBy("label", "embedding").agg(F.min("vec_id").alias("item"), F.count("*").alias("copies"))
    distinct = stored(distinct, "distinct-vectors")
    # Buckets are counted on narrow rows; vectors then go only to buckets that they share.
    placed = stored(distinct.select("item", "label", "embedding").mapInArrow(_place(tables), "item bigint, bucket bigint"), "vector-buckets")
    met = placed.join(part_counts(placed, "bucket", BLOCK_ROWS), "bucket")
    shared = met.groupBy("item").agg(F.array_sort(F.collect_set(F.struct("bucket", "_parts"))).alias("met"))
    spread = distinct.join(shared, "item").select("item", "copies", "embedding", F.col("met.bucket").alias("buckets"), F.inline("met"))
    blocks = split_blocks(spread, "item").repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")
    found = stored(blocks.mapInArrow(_link(least), "item bigint, links bigint, root bigint"), "vector-links")
    links = found.groupBy("item").agg(F.sum("links").alias("links"))
    roots = components(found.select(F.col("item").alias("a"), F.col("root").alias("b")))
    named = (
        distinct.select("item", "copies", *keys)
        .join(links, "item", "left").join(roots, F.col("item") == F.col("node"), "left")
        .filter("copies > 1 or links is not null")
        .select("key", "key2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "item").alias("root"))
    )
    usable = valid & F.col("vec_id").isNotNull()
    keyed = rows.select("vec_id", F.when(usable, keys[0]).alias("key"), F.when(usable, keys[1]).alias("key2"))
    return keyed.join(named, ["key", "key2"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("bigint")).alias("n_links"), F.coalesce("root", "vec_id").alias("component_id")
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def vector_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups among all embeddings."""
    return near_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
