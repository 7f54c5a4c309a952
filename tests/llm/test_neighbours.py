"""Nearest vectors against a comparison of every pair."""

from __future__ import annotations

import numpy as np
import pytest

from slotframe.llm import neighbours

SCHEMA = "vec_id bigint, embedding array<float>, label int, score string"


def all_pairs(rows, asked, k=10):
    usable = {}
    for i, vector in rows:
        if vector and None not in vector and np.isfinite(vector).all() and np.any(vector):
            usable[i] = min(vector, usable.get(i, vector))
    want = {}
    for q in sorted(asked & usable.keys()):
        x = np.array(usable[q], np.float32).astype(float)
        near = sorted(
            (float(np.linalg.norm(x - np.array(v, np.float32).astype(float))), i)
            for i, v in usable.items() if i != q and len(v) == len(x)
        )
        want[q] = near[:k]
    return want


def found(frame):
    got = {}
    for r in sorted(frame.collect(), key=lambda r: (r["query_id"], r["rank"])):
        near = got.setdefault(r["query_id"], [])
        assert r["rank"] == len(near) + 1
        near.append((r["score"], r["vec_id"]))
    return got


def same(got, want):
    assert got.keys() == {q for q, near in want.items() if near}
    for q, near in got.items():
        assert [i for _, i in near] == [i for _, i in want[q]]
        assert [s for s, _ in near] == pytest.approx([s for s, _ in want[q]], rel=1e-12, abs=1e-12)


@pytest.mark.parametrize("blocks", [(4096, 32_768), (7, 40)])
def test_nearest_match_all_pairs_with_copies_and_odd_rows(spark, monkeypatch, blocks):
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", blocks[0])
    monkeypatch.setattr(neighbours, "VECTOR_BLOCK", blocks[1])
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=12).astype(np.float32).tolist()) for i in range(300)]
    rows += [(i, rows[i % 3][1]) for i in range(300, 360)]  # more copies than a query returns
    rows += [
        (400, None), (401, []), (402, [0.0] * 12), (403, [float("nan")] + [1.0] * 11), (404, [float("inf")] + [1.0] * 11),
        (405, [None] + [1.0] * 11), (410, [1.0, 2.0]), (420, [3.0, 2.0]), (430, [1e30] * 12), (440, [1e-30] * 12),
        rows[10], rows[20], (30, [9.0] * 12),
    ]
    frame = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], SCHEMA)
    asked = {i for i, _ in rows if i % 10 == 0}
    same(found(neighbours.nearest_vectors(frame.filter("vec_id % 10 = 0"), frame)), all_pairs(rows, asked))


def test_fewer_candidates_than_asked_for_and_none(spark):
    frame = spark.createDataFrame([(0, [1.0, 0.0], 1, "x"), (1, [0.0, 1.0], 1, "x"), (2, [0.0, 3.0], None, None)], SCHEMA)
    got = found(neighbours.nearest_vectors(frame.filter("vec_id = 0"), frame))
    assert [i for _, i in got[0]] == [1, 2]
    assert neighbours.nearest_vectors(frame.filter("vec_id < 0"), frame).collect() == []
    assert neighbours.nearest_vectors(frame, frame.filter("vec_id < 0")).collect() == []


def test_bounds_hold_for_every_pair():
    rng = np.random.default_rng(9)
    a = rng.normal(size=(40, 16)) * 10.0 ** rng.integers(-3, 4, (40, 1))
    b = np.concatenate((rng.normal(size=(60, 16)), a[:20], a[:20] * (1 + 1e-9)))
    lower, upper = neighbours.distance_bounds(neighbours.Codes(a), neighbours.Codes(b), slice(None), slice(None))
    true = np.linalg.norm(a[:, None] - b[None], axis=2)
    assert (lower <= true).all() and (true <= upper).all()
