"""The conversation trie against one built from plain dictionaries.

All chat turns below are made up for these tests.
"""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from slotframe.llm import prefixes

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth int, words string"


def plain_trie(rows, known=()):
    convs = {c: [] for c in known if c is not None}
    for conv, turn, role, text in rows:
        if conv is not None:
            convs.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = {}, {}
    for conv, turns in convs.items():
        path = tuple(t[2:] for t in sorted(turns))
        ends.setdefault(path, []).append(conv)
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(conv)
    want = {}
    for path, inside in members.items():
        below = [p for p in members if p[: len(path)] == path]
        words = sum((len(members[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in below if p)
        childless = [p for p in below if not any(len(q) == len(p) + 1 and q[:-1] == p for q in below)]
        want[min(inside), len(path)] = (
            min(members[path[:-1]]) if path else None, len(inside), sum(len(p) == len(path) + 1 for p in below), len(childless), words,
            hashlib.sha256(",".join(map(str, sorted(ends.get(path, [])))).encode()).hexdigest(),
        )
    return want


def found(frame):
    rows = frame.collect()
    got = {(r["conv_id"], r["depth"]): tuple(r[2:]) for r in rows}
    assert len(got) == len(rows)
    return got


@pytest.mark.parametrize("shard", [200_000, 1])
def test_nodes_match_a_plain_trie(spark, monkeypatch, shard):
    monkeypatch.setattr(prefixes, "SHARD_TURNS", shard)
    rng = random.Random(6)
    texts = ["one", "two words", "a\tb\x0bc  d", "", None, "日本 語", "\xa0x", "long " * 50]
    rows = []
    for conv in range(120):
        for turn in range(rng.choice([1, 2, 3, 3, 6])):
            rows.append((conv * 7 % 121, turn if rng.random() < 0.95 else None, rng.choice(["user", "user", "assistant", None]), rng.choice(texts)))
    rows += rows[::20] + [(None, 1, "user", "lost"), (5, 0, "use", "r")]
    frame = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    known = [*range(-3, 125), None]
    more = spark.createDataFrame([(c,) for c in known], "conv_id bigint")
    assert found(prefixes.prefix_nodes(frame, more)) == plain_trie(rows, known)
    assert found(prefixes.prefix_nodes(frame)) == plain_trie(rows)


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert prefixes.prefix_nodes(nothing).collect() == []
    one = spark.createDataFrame([(4,)], "conv_id bigint")
    assert found(prefixes.prefix_nodes(nothing, one)) == plain_trie([], [4])


def test_slots_are_one_per_distinct_digest_without_gaps():
    rng = np.random.default_rng(1)
    digests = rng.integers(0, 40, (5000, 2))
    slots, n = prefixes.node_slots(digests)
    pairs = {(a, b, s) for (a, b), s in zip(digests.tolist(), slots.tolist())}
    assert len(pairs) == n == len({p[:2] for p in pairs})
    assert {p[2] for p in pairs} == set(range(n))
    assert prefixes.node_slots(np.zeros((0, 2), np.int64))[1] == 0
