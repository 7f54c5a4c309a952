"""Conversation repair against a plain search over all alignments.

All chat turns below are made up for these tests.
"""

from __future__ import annotations

import functools
import hashlib
import random
import re

import pytest

from slotframe.llm import turns

SCHEMA = "conv_id bigint, turn bigint, role string, text string, cost int, place string"


def plain_repair(symbols: str) -> tuple[int, str]:
    """Cheapest edits over every feasible length, each aligned cell by cell."""
    best = None
    for length in [0, *range(2, len(symbols) + 4)]:
        target = ("s" if length % 2 else "") + "ua" * (length // 2)

        @functools.cache
        def rest(i, j):
            options = []
            if i < len(symbols):
                cost, edits = rest(i + 1, j)
                options.append((cost + 2, "D" + edits))
            if j < length and target[j] != "s":
                cost, edits = rest(i, j + 1)
                options.append((cost + 5, "I" + edits))
            if i < len(symbols) and j < length and symbols[i] != "x":
                cost, edits = rest(i + 1, j + 1)
                cost += 5 * symbols[i].isupper()
                if symbols[i].lower() == target[j]:
                    options.append((cost, "K" + edits))
                elif target[j] != "s":
                    options.append((cost + 1, "R" + edits))
            return min(options) if options else ((0, "") if i == len(symbols) and j == length else (10**6, ""))

        found = rest(0, 0)
        best = found if best is None else min(best, found)
    return best


@pytest.mark.parametrize("window", [512, 3, 1])
def test_edits_match_a_search_over_all_lengths(window):
    rng = random.Random(window)
    assert turns.repair_edits("", window) == (0, "")
    for _ in range(1500):
        letters = rng.choice(["suaoSUAOx", "uuaaas", "uax", "UAx", "sx", "uauauax"])
        symbols = "".join(rng.choices(letters, k=rng.randint(1, 11)))
        assert turns.repair_edits(symbols, window) == plain_repair(symbols), symbols


def test_long_conversations_give_the_same_edits_in_any_window():
    rng = random.Random(2)
    symbols = "s" + "".join(rng.choices(["ua", "u", "a", "x", "U", "uaua", "s"], [60, 2, 2, 2, 2, 60, 1], k=500))
    assert turns.repair_edits(symbols, 512) == turns.repair_edits(symbols, 64) == turns.repair_edits(symbols, 4096)


def expected(rows):
    """The result for one conversation, step by step."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
    rows = [(t, role or "", text or "") for t, role, text in rows]
    numbers = {t for t, _, _ in rows if t is not None}
    seen, symbols, counts = set(), "", dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    for _, role, text in rows:
        visible = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = "blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        letter = role[:1] if role[:1] in ("s", "u", "a") else "o"
        symbols += "x" if fault in ("blank", "duplicate") else letter.upper() if fault else letter
    cost, audit = plain_repair(symbols)
    length = len(audit) - audit.count("D")
    target = ("s" if length % 2 else "") + "ua" * (length // 2)
    lines, at, j = [], 0, 0
    for edit in audit:
        role, text = ("", "") if edit == "I" else rows[at][1:]
        at += edit != "I"
        if edit == "D":
            continue
        lines.append(f"{role if edit == 'K' else {'u': 'user', 'a': 'assistant'}[target[j]]}:{text}")
        j += 1
    initials = [role[:1] for _, role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return (gaps, *counts.values(), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_whole_conversations_with_odd_rows(spark):
    rng = random.Random(8)
    texts = ["Fine.", "Yes!", "cut off", " \t\n", "", None, "日本語。", "Ends here. \n", "Why?", "A line\nand more."]
    rows = []
    for conv in range(60):
        for turn in range(rng.randint(1, 9)):
            number = None if rng.random() < 0.05 else turn + rng.choice([0, 0, 0, 3])
            role = rng.choice(["system", "user", "user", "assistant", "assistant", "tool", "", None])
            rows.append((conv, number, role, f"{rng.choice(texts[:4])} {turn}." if rng.random() < 0.6 else rng.choice(texts)))
    rows += rows[::9]
    frame = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    known = spark.createDataFrame([(c,) for c in [*range(62), 3]], "conv_id bigint")
    got = {r[0]: tuple(r[1:]) for r in turns.repair_conversations(frame, known).collect()}
    want = {c: expected([r[1:] for r in rows if r[0] == c]) for c in range(62)}
    assert got == want


def test_empty_table_and_null_conversation(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert turns.repair_conversations(nothing).collect() == []
    assert turns.repair_conversations(nothing, nothing).collect() == []
    one = spark.createDataFrame([(None, 1, "user", "Hello.", 1, "x"), (None, 2, "assistant", "Hello.", 1, "x")], SCHEMA)
    (row,) = turns.repair_conversations(one, one).collect()
    assert (row["conv_id"], row["audit"], row["cost"]) == (None, "KK", 0)
