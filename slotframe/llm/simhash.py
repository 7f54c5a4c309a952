"""Near-duplicate documents by SimHash fingerprints, searched with BK-trees.

A fingerprint has 64 bits. Two that differ in at most four bits agree on at least two of
six bit blocks, so each pair of blocks is a key that splits all fingerprints into shards in
which every link is found. A shard becomes BK-trees of bounded size, sent to the tasks that
search them.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotframe.llm.shared import Forest, block_pairs, components, numbered, stored, whole_groups

SHINGLE_WORDS = 4
MAX_BITS = 4
TREE_SIZE = 2048


def fingerprint(text: bytes, words: int = SHINGLE_WORDS, seed: int = 42) -> int:
    """The majority of each bit over the hashes of all word shingles, repeats included."""
    tokens = text.lower().split()  # on bytes, both touch ASCII only
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(words, len(tokens))
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[a:b], seed) for a, b in zip(starts[: len(tokens) - k + 1].tolist(), ends[k - 1:].tolist())], np.uint64
    )
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 14):
        part = hashes[i: i + (1 << 14)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def simhash(text: str = "text", words: int = SHINGLE_WORDS) -> F.Column:
    """SimHash fingerprint of a text column as a signed 64-bit integer; null counts as empty."""

    def run(texts: pa.Array) -> pa.Array:
        prints = [fingerprint((t or "").encode(), words) for t in texts.to_pylist()]
        return pa.array(np.array(prints, np.uint64).view(np.int64))

    return F.arrow_udf(run, "bigint")(F.col(text))


class BKTree:
    """A metric tree: children are keyed by their Hamming distance to the parent."""

    def __init__(self) -> None:
        self.root: list | None = None

    def add(self, value: int, item: int) -> None:
        if self.root is None:
            self.root = [value, item, {}]
            return
        node = self.root
        while True:
            apart = (value ^ node[0]).bit_count()
            child = node[2].get(apart)
            if child is None:
                node[2][apart] = [value, item, {}]
                return
            node = child

    def within(self, value: int, radius: int) -> Iterator[int]:
        """Items at most ``radius`` bits away; only edges that can lead to one are followed."""
        open_nodes = [self.root] if self.root else []
        while open_nodes:
            at, item, children = open_nodes.pop()
            apart = (value ^ at).bit_count()
            if apart <= radius:
                yield item
            for distance, child in children.items():
                if apart - radius <= distance <= apart + radius:
                    open_nodes.append(child)


def block_masks(max_bits: int) -> list[int]:
    """Bit masks such that any two fingerprints within ``max_bits`` agree under one of them."""
    edges = [round(i * 64 / (max_bits + 2)) for i in range(max_bits + 3)]
    blocks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges[:-1], edges[1:])]
    return [a | b for a, b in itertools.combinations(blocks, 2)]


def _search(max_bits: int):
    """Search shards sorted by block: the low part is the tree, the high part the queries.
    Emits one edge from each linked item to the smallest of its group in the shard."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, edges in whole_groups(batches, ["shard", "low", "high"]):
            prints, items = table["print"].to_numpy().view(np.uint64).tolist(), table["item"].to_numpy().tolist()
            part, low, high = (table[c].to_numpy() for c in ("part", "low", "high"))
            is_tree, is_query = (part == low).tolist(), (part == high).tolist()
            forest = Forest()
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
                if b - a == 2:
                    if (prints[a] ^ prints[a + 1]).bit_count() <= max_bits:
                        forest.join(items[a], items[a + 1])
                    continue
                tree = BKTree()
                for i in range(a, b):
                    if is_tree[i]:
                        tree.add(prints[i], items[i])
                for i in range(a, b):
                    if is_query[i]:
                        for other in tree.within(prints[i], max_bits):
                            if other != items[i]:
                                forest.join(other, items[i])
            found = forest.edges()
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["a", "b"])

    return run


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, text: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (hex) and ``component_id`` of every document.

    Documents link when their fingerprints differ in at most ``max_bits`` bits; a component is
    all that links reach, named by its smallest doc_id. Equal fingerprints are searched once.
    Texts without words have fingerprint zero and link like any other. A row with a null
    doc_id has a null component.
    """
    prints = stored(docs.select("doc_id", simhash(text, words).alias("print")), "fingerprints")
    distinct = prints.filter("doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("item"), F.count("*").alias("copies"))
    masks = F.array(*[
        F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(int(np.uint64(m).view(np.int64)))))
        for i, m in enumerate(block_masks(max_bits))
    ])
    shards = distinct.select(F.explode(masks).alias("shard"), "print", "item")
    blocks = block_pairs(shards, "shard", "item", TREE_SIZE)
    placed = blocks.repartition("shard", "low", "high").sortWithinPartitions("shard", "low", "high")
    links = placed.mapInArrow(_search(max_bits), "a bigint, b bigint")
    roots = components(links)
    named = (
        distinct.join(roots, distinct["item"] == roots["node"], "left")
        .filter("copies > 1 or root is not null")
        .select("print", F.coalesce("root", "item").alias("root"))
    )
    return prints.join(named, "print", "left").select(
        "doc_id",
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id")).alias("component_id"),
    )


def keep_first(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of each group of near-duplicates, with all its columns: the one with the smallest
    doc_id. Of rows with the same doc_id and like texts one stays; a row without doc_id stays
    only where its whole group has none."""
    rows, row = numbered(docs, "numbered-texts")
    groups = near_duplicates(rows.select(F.col(row).alias("doc_id"), "text"), words, max_bits)
    named = groups.select(F.col("doc_id").alias(row), "component_id").join(rows.select(row, "doc_id"), row)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", row)
    first = named.groupBy("component_id").agg(F.min_by(row, order).alias(row))
    return rows.join(first.select(row), row, "left_semi").select(docs.columns)


def simhash_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-duplicates among all documents."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
