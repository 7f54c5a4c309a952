"""The chain from documents to packed sequences, on made-up texts and on an empty table."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def run(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return corpus_pipeline.run(spark, str(folder)).collect()


def test_whole_chain(spark, tmp_path):
    rng = random.Random(12)
    words = ["".join(rng.choices("aeiou" + "lmnrst" * 2, k=rng.randint(2, 9))) for _ in range(900)]
    texts = [" ".join(rng.choices(words, k=rng.randint(150, 400))) + "." for _ in range(30)]
    copies, poor = [texts[0], texts[1]], ["too short", "", None, "again and again and " * 60]
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts + copies + poor)]
    pieces = run(spark, tmp_path, rows)
    used = {p.doc_id for p in pieces}
    assert used and used <= set(range(30))
    filled = {}
    for p in pieces:
        filled.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in filled.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 2048


def test_empty_table(spark, tmp_path):
    assert run(spark, tmp_path, []) == []
