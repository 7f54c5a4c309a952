"""Helpers shared by the corpus operators: stored intermediate tables, word positions in
Arrow text columns, blocks of large groups, and connected components."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotframe.session import shared_dir

WORD = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = (1 << 20) - 1

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def stored(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` as a table in the session's shared folder and read it back.

    This cuts the lineage: a lost executor costs only its running tasks, and readers never
    repeat the work behind the table.
    """
    path = f"{shared_dir(df.sparkSession)}/corpus/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame, name: str) -> tuple[DataFrame, str]:
    """The rows stored with a number of their own, and the name of that column.

    Rows whose ``doc_id`` is null or repeated can then be told apart. Storing them fixes the
    numbers, which a second run of the plan could give out differently.
    """
    taken, column = {c.lower() for c in docs.columns}, "row"
    while column in taken:
        column = f"_{column}"
    return stored(docs.withColumn(column, F.monotonically_increasing_id()), name), column


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows with at most ``max_bytes`` of UTF-8 (a longer
    text comes alone and whole): first row, end row, row offsets and bytes. Null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
        end = min(end, len(column))
        yield first, end, offsets[first: end + 1] - offsets[first], data[offsets[first]: offsets[end]]
        first = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end (exclusive) and row of every word; a word never spans two rows."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, none
    inside = ~_SPACE[data]
    before = np.concatenate(([False], inside[:-1]))
    after = np.concatenate((inside[1:], [False]))
    filled = offsets[:-1] < offsets[1:]
    before[offsets[:-1][filled]] = False
    after[offsets[1:][filled] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def _splitmix(values: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: spreads every input bit over the whole result."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_CODES = _splitmix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]
_POWERS: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and of its inverse. Those for an ordinary slice of text
    are kept; longer ones, for a very long text, are made anew and go with it."""

    def powers(size: int) -> dict[str, np.ndarray]:
        made = {}
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base & _MASK, np.uint64)
            steps[0] = 1
            made[name] = np.cumprod(steps, dtype=np.uint64)
        return made

    if n > SLICE_BYTES + 1:
        long = powers(n)
        return long["up"], long["down"]
    if not _POWERS:
        _POWERS.update(powers(SLICE_BYTES + 1))
    return _POWERS["up"], _POWERS["down"]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each word from running sums; ``lower`` ignores the case of A-Z."""
    up, down = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.multiply((_LOWER_CODES if lower else _BYTE_CODES)[data], up[: len(data)], out=sums[1:])
    np.cumsum(sums, out=sums)
    return _splitmix((sums[ends] - sums[starts]) * down[starts])


def block_pairs(rows: DataFrame, key: str, member: str, size: int) -> DataFrame:
    """Prepare an exact comparison of all rows with the same ``key``, in bounded blocks.

    Keys with one row are dropped, having nothing to compare. A key with more than ``size``
    rows is split into parts by a hash of ``member``; each pair of parts becomes a block of
    its own, so no task needs a whole hot key and no pair is missed. Adds ``part``,
    ``low`` and ``high``: a block (key, low, high) compares part low with part high.
    """
    return split_blocks(rows.join(part_counts(rows, key, size), key), member)


def part_counts(rows: DataFrame, key: str, size: int) -> DataFrame:
    """Each key with more than one row, and in how many parts (``_parts``) its rows are compared."""
    counts = rows.groupBy(key).agg(F.count("*").alias("_n")).filter("_n > 1")
    return counts.select(key, F.ceil(F.col("_n") / size).cast("int").alias("_parts"))


def split_blocks(rows: DataFrame, member: str) -> DataFrame:
    """Deal rows that know their key's ``_parts`` to the blocks of ``block_pairs``."""
    split = rows.withColumn("part", F.pmod(F.xxhash64(member), F.col("_parts")).cast("int"))
    return (
        split.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
        .withColumn("low", F.least("part", "_other"))
        .withColumn("high", F.greatest("part", "_other"))
        .drop("_parts", "_other")
    )


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], target_rows: int = 50_000) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """From batches sorted by ``keys``, yield tables that never cut a group, with the row
    offsets of their groups."""
    held: list[pa.RecordBatch] = []

    def bounds(table: pa.Table) -> np.ndarray:
        change = np.zeros(len(table), bool)
        change[:1] = True
        for key in keys:
            values = table[key].to_numpy()
            change[1:] |= values[1:] != values[:-1]
        return np.append(np.flatnonzero(change), len(table))

    for batch in batches:
        held.append(batch)
        if sum(len(b) for b in held) < target_rows:
            continue
        table = pa.Table.from_batches(held)
        edges = bounds(table)
        if len(edges) > 2:
            yield table.slice(0, edges[-2]), edges[:-1]
            held = table.slice(edges[-2]).to_batches()
    if held and sum(len(b) for b in held):
        table = pa.Table.from_batches(held)
        yield table, bounds(table)


class Forest:
    """Union-find over a bounded block; each root is the smallest member of its tree."""

    def __init__(self) -> None:
        self.parent: dict[int, int] = {}

    def root(self, item: int) -> int:
        parent = self.parent
        top = item
        while (up := parent.get(top, top)) != top:
            top = up
        while (up := parent.get(item, item)) != top:
            parent[item], item = top, up
        return top

    def join(self, a: int, b: int) -> None:
        a, b = self.root(a), self.root(b)
        if a != b:
            self.parent[max(a, b)] = min(a, b)

    def edges(self) -> list[tuple[int, int]]:
        return [(item, self.root(item)) for item in list(self.parent)]


def components(edges: DataFrame) -> DataFrame:
    """Connected components of undirected edges (``a``, ``b``): ``node`` and ``root``, the
    smallest node reachable.

    Alternates large-star and small-star steps: every edge moves toward the smallest
    neighbour until each component is a star. Minima are aggregated before they are shuffled
    and no neighbour list is ever gathered, so a node with very many links is no hot spot.
    Each round is checkpointed.
    """
    shared_dir(edges.sparkSession)

    def pull(both: DataFrame, moved: DataFrame) -> DataFrame:
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        return moved.join(least, "a")

    def state(table: DataFrame):
        return table.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    # Edges point from the larger node to the smaller.
    now = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    seen = state(now)
    while seen[0]:
        # Large star: each larger neighbour of a node links to the node's smallest neighbour.
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        up = now.select(F.col("b").alias("a"), F.col("a").alias("v"))
        large = pull(both, up).select(F.col("v").alias("a"), F.least("m", "a").alias("b"))
        large = large.filter("a <> b").distinct()
        # Small star: a node and its smaller neighbours link to the smallest of them.
        low = pull(large, large)
        small = low.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(low.select("a", F.col("m").alias("b")))
        now = small.filter("a <> b").distinct().checkpoint()
        before, seen = seen, state(now)
        if before == seen:
            break
    nodes = now.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return nodes
