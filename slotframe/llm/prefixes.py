"""The prefix trie of conversations, as one row per node with its counts.

A node is a distinct sequence of opening turns, named by a 128-bit digest that chains over the
turns. Conversations are dealt into shards; each shard puts the prefixes of its conversations into
a table of its own: a minimal perfect hash, checked against the digests themselves, gives every
distinct prefix a slot in flat arrays. Counts are scattered into the slots and added up along
parent slots, deepest first.

A prefix may lie in many shards, so each node is counted where its smallest conversation lies.
Sums over subtrees are then plain sums of what the shards found, however the conversations are
dealt: an opening that a third of them share is added up once per shard, not row by row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotframe.llm.shared import _splitmix, stored, whole_groups

SHARD_TURNS = 200_000
_ROOT = bytes(16)
_NODE = ["high", "low"]
_CHAIN = ["conv_id", "depth", *_NODE, "parent_high", "parent_low", "words", "ends"]


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From turns sorted by conversation, each led by a row without turn: the digest of every
    prefix and of the one before it, the words of its last turn, and whether it is the whole
    conversation. Only the latest prefix is kept between turns."""

    def table(rows: list[list]) -> pa.RecordBatch:
        conv, depth, digests, parents, words, ends = zip(*rows)
        named, before = (np.frombuffer(b"".join(d), np.int64).reshape(-1, 2) for d in (digests, parents))
        numbers = [pa.array(c, pa.int64()) for c in (conv, depth)]
        numbers += [pa.array(np.ascontiguousarray(c)) for c in (*named.T, *before.T)]
        return pa.RecordBatch.from_arrays([*numbers, pa.array(words, pa.int64()), pa.array(ends, pa.bool_())], _CHAIN)

    held: list[list] = []
    for batch in batches:
        for conv, leads, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "leads", "role", "text"))):
            if leads:
                held.append([conv, 0, _ROOT, _ROOT, 0, True])
                continue
            before = held[-1]
            before[5] = False
            raw = text.encode()
            digest = hashlib.blake2b(before[2] + f"{len(role)}:{role}".encode() + raw, digest_size=16).digest()
            held.append([conv, before[1] + 1, digest, before[2], len(raw.split()), True])
        if len(held) > 1:
            yield table(held[:-1])
            held = held[-1:]
    if held:
        yield table(held)


def node_slots(digests: np.ndarray) -> tuple[np.ndarray, int]:
    """Slots without gaps for the distinct rows of ``digests`` (two integers each), and their number.

    All rows still without a slot are hashed into a table as large as they are many. A place
    belongs to one digest; rows with that very digest get its slot, all others try again.
    """
    slots = np.empty(len(digests), np.int64)
    left, used, level = np.arange(len(digests)), 0, 0
    while len(left):
        level += 1
        mine = digests[left]
        at = (_splitmix(mine[:, 0].view(np.uint64) + np.uint64(level)) ^ mine[:, 1].view(np.uint64)) % np.uint64(len(left))
        at = at.astype(np.int64)
        holder = np.full(len(left), -1)
        holder[at] = left
        placed = (digests[holder[at]] == mine).all(axis=1)
        numbers = np.cumsum(holder >= 0) - 1
        slots[left[placed]] = used + numbers[at[placed]]
        used += int(numbers[-1]) + 1
        left = left[~placed]
    return slots, used


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Subtree sums of each shard. A prefix is followed by a row with its counts if this is the
    smallest conversation that has it."""
    for table, _ in whole_groups(batches, ["conv_id"], SHARD_TURNS):
        counted = table["n_convs"].to_numpy()  # zero for prefixes counted elsewhere
        is_turn = table["is_turn"].to_numpy()
        at = np.flatnonzero(is_turn)
        digests = np.stack([table[c].to_numpy()[at] for c in _NODE], axis=1)
        depth, words = table["depth"].to_numpy()[at], table["words"].to_numpy()[at]
        slots, n = node_slots(digests)
        own = np.flatnonzero(~is_turn)
        row = np.searchsorted(at, own) - 1

        parent, level = np.zeros(n, np.int64), np.zeros(n, np.int64)
        level[slots] = depth
        deeper = np.flatnonzero(depth)
        parent[slots[deeper]] = slots[deeper - 1]
        sums = np.zeros((n, 3), np.int64)  # children, leaves, saved tokens
        np.add.at(sums[:, 0], parent[slots[row[depth[row] > 0]]], 1)
        sums[slots[row], 1] = table["ends"].to_numpy()[own]
        sums[slots[row], 2] = (counted[own] - 1) * words[row]
        order = np.argsort(-level, kind="stable")
        edges = np.flatnonzero(np.diff(level[order], prepend=-1, append=-1))
        for a, b in zip(edges[:-1], edges[1:]):
            nodes = order[a:b]
            if level[nodes[0]]:
                np.add.at(sums[:, 1:], parent[nodes], sums[nodes, 1:])

        names = np.empty((n, 2), np.int64)
        names[slots] = digests
        found = np.flatnonzero(sums.any(axis=1))
        columns = [np.ascontiguousarray(c) for c in (*names[found].T, *sums[found].T)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [*_NODE, "n_children", "n_leaves", "saved_tokens"])


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined conversations that end at each node, as they pass in order."""
    node, hashed = None, None
    schema = pa.schema([("high", pa.int64()), ("low", pa.int64()), ("ends_sha256", pa.string())])
    for batch in batches:
        done = []
        for high, low, conv in zip(*(batch[c].to_pylist() for c in (*_NODE, "conv_id"))):
            if node == (high, low):
                hashed.update(f",{conv}".encode())
                continue
            if node:
                done.append({"high": node[0], "low": node[1], "ends_sha256": hashed.hexdigest()})
            node, hashed = (high, low), hashlib.sha256(str(conv).encode())
        if done:
            yield pa.RecordBatch.from_pylist(done, schema)
    if node:
        yield pa.RecordBatch.from_pylist([{"high": node[0], "low": node[1], "ends_sha256": hashed.hexdigest()}], schema)


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of opening turns (role and text), the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are ordered by ``turn``, null
    first, then role and text. Null role or text is empty; rows without ``conv_id`` are left out.
    ``conversations`` names further ones that may have no turn. Returns ``conv_id`` (the smallest
    conversation that starts so), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves`` (in its subtree, itself included), ``saved_tokens`` (words of repeated turns in
    its subtree that need storing only once) and ``ends_sha256`` (of the conversations that end here).
    """
    rows = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.lit(False).alias("leads"), "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    known = rows.select("conv_id")
    if conversations is not None:
        known = known.unionByName(conversations.filter("conv_id is not null").select(F.col("conv_id").cast("bigint").alias("conv_id")))
    led = rows.unionByName(known.distinct().withColumn("leads", F.lit(True)), allowMissingColumns=True)
    ordered = led.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("leads"), F.asc_nulls_first("turn"), "role", "text")
    types = ", ".join(f"{c} {'boolean' if c == 'ends' else 'bigint'}" for c in _CHAIN)
    chain = stored(ordered.mapInArrow(_chain, types), "prefix-chains")
    nodes = stored(
        chain.groupBy(*_NODE).agg(
            F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.count("*").alias("n_convs"),
            F.min("parent_high").alias("parent_high"), F.min("parent_low").alias("parent_low"), F.min("ends").alias("ends"),
        ),
        "prefix-nodes",
    )
    # A node's counts travel to the row of its smallest conversation, which has that depth once.
    none = F.lit(0).cast("bigint")
    dealt = chain.select("conv_id", "depth", F.lit(True).alias("is_turn"), *_NODE, "words", none.alias("n_convs"), "ends").unionByName(
        nodes.select("conv_id", "depth", F.lit(False).alias("is_turn"), *_NODE, none.alias("words"), "n_convs", "ends")
    )
    sums = (
        dealt.repartition("conv_id").sortWithinPartitions("conv_id", "depth", F.desc("is_turn"))
        .mapInArrow(_add_up, "high bigint, low bigint, n_children bigint, n_leaves bigint, saved_tokens bigint")
        .groupBy(*_NODE).agg(*[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")])
    )
    ends = (
        chain.filter("ends").select(*_NODE, "conv_id").repartition(*_NODE).sortWithinPartitions(*_NODE, "conv_id")
        .mapInArrow(_hash_ends, "high bigint, low bigint, ends_sha256 string")
    )
    parents = nodes.select(F.col("high").alias("parent_high"), F.col("low").alias("parent_low"), F.col("conv_id").alias("_parent"))
    return (
        nodes.join(sums, _NODE, "left").join(ends, _NODE, "left").join(parents, ["parent_high", "parent_low"], "left")
        .select(
            "conv_id", "depth", F.when(F.col("depth") > 0, F.col("_parent")).alias("parent_conv_id"), "n_convs",
            *[F.coalesce(c, none).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")],
            F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        )
    )
