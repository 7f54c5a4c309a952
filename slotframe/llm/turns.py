"""Repair of conversation structure by aligning turns to an alternating grammar.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Its length alone fixes the roles of all its turns, so a damaged conversation is
aligned (Wagner-Fischer) to the one role string of every feasible length, and the cheapest
alignment names the edits. Read from the end, these role strings are all the same, so one table
holds the costs for every length. A quick repair gives an incumbent cost; cells that cannot be
part of a cheaper one lie outside a band (Ukkonen) and are not computed.

Long conversations are aligned in windows. What follows a window matters only through its first
role, so costs pass from window to window exactly, and memory does not grow with the conversation.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotframe.llm.shared import stored

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
WINDOW = 512
MUST_GO = "x"  # symbol of a blank or repeated turn
_ROLES = {"u": "user", "a": "assistant"}
_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _wanted(remaining: int) -> str:
    """Role of a turn that has ``remaining`` turns from itself to the end."""
    return "a" if remaining % 2 else "u"


class Alignment:
    """Costs of aligning a window of turns to role strings of every length.

    ``symbols`` has a letter per turn: its role's initial (``o`` for another role), upper case
    if the turn is cut off, or ``MUST_GO``. ``after`` holds the costs of what follows the window
    when nothing, an odd number, or an even number of turns remains there, and ``lead_after``
    that of everything after it when no turn was kept so far and a system turn is still to come.
    ``rows[i]`` are the costs from turn i on by the number of remaining turns, from ``low[i]``.
    """

    def __init__(self, symbols: str, after: tuple[float, ...], lead_after: float, last: bool) -> None:
        n = len(symbols)
        self.symbols, self.last = symbols, last
        regular = np.array([0, *[c.islower() and c != MUST_GO for c in reversed(symbols)]]).cumsum()[::-1]
        spare = self._incumbent(after) + 2 * INSERT  # two more turns reach any role to start with
        self.low = np.maximum(0, regular - spare // DELETE).tolist()
        high = (regular + 2 + spare // (TRUNCATED - DELETE)).tolist()
        end = np.full(high[n] + 1, math.inf)
        end[:3] = after
        self.rows = [end] * (n + 1)
        if last:
            self.rows[n] = self._insert(end, 0)
        self.lead = [lead_after] * (n + 1)
        for i in range(n - 1, -1, -1):
            low, high_i, below = self.low[i], high[i], self.low[i + 1]
            padded = np.full(high_i - low + 2, math.inf)  # costs after turn i, from one fewer turn on
            a, b = max(low - 1, below), min(high_i + 1, below + len(self.rows[i + 1]))
            padded[a - low + 1: b - low + 1] = self.rows[i + 1][a - below: b - below]
            uses = np.array([self.use(i, "u"), self.use(i, "a")])
            use = uses[np.arange(low, high_i + 1) % 2]
            self.rows[i] = self._insert(np.minimum(padded[1:] + DELETE, padded[:-1] + use), low)
            self.lead[i] = min(self.lead[i + 1] + DELETE, self.use(i, "s") + self.ends(i + 1)[2])

    def _incumbent(self, after: tuple[float, ...]) -> int:
        """Cost of a quick repair beyond what every repair pays: from the end, a turn of the
        wrong role is deleted if the turn before it fits instead, else it gets the other role."""
        turns = [c for c in reversed(self.symbols) if c.islower() and c != MUST_GO]
        remaining, cost = int(np.argmin(after)), 0
        for turn, before in zip(turns, [*turns[1:], ""]):
            wanted = _wanted(remaining + 1)
            if turn != wanted and before == wanted:
                cost += DELETE
                continue
            cost += REROLE * (turn != wanted)
            remaining += 1
        return cost

    @staticmethod
    def _insert(row: np.ndarray, low: int) -> np.ndarray:
        """Allow any number of inserted turns in front."""
        price = INSERT * np.arange(low, low + len(row))
        return np.minimum.accumulate(row - price) + price

    def use(self, i: int, role: str) -> float:
        """Cost of keeping turn i where ``role`` is wanted."""
        symbol = self.symbols[i]
        if symbol == MUST_GO or (role == "s" and symbol.lower() != "s"):
            return math.inf
        return TRUNCATED * symbol.isupper() + REROLE * (symbol.lower() != role)

    def cost(self, i: int, remaining: int) -> float:
        at = remaining - self.low[i]
        return float(self.rows[i][at]) if 0 <= at < len(self.rows[i]) else math.inf

    def ends(self, i: int) -> tuple[float, float, float]:
        """Least costs from turn i on if nothing, an odd or an even number of turns remains."""
        low, row = self.low[i], self.rows[i]
        odd = row[(low + 1) % 2:: 2]
        even = row[2 if low == 0 else low % 2:: 2]
        return self.cost(i, 0), float(odd.min(initial=math.inf)), float(even.min(initial=math.inf))

    def trace(self, alive: set[int], lead: bool, left: float) -> tuple[str, set[int], bool, float]:
        """Follow all cheapest repairs at once and keep those whose edits come first in ASCII
        order. ``alive`` holds their remaining lengths and ``lead`` says whether one still waits
        for its system turn; all have the cost ``left`` to go. Returns the edits and the same
        three for the end of the window."""
        edits, i, n = [], 0, len(self.symbols)
        while i < n or (self.last and left > 0):
            if i < n:
                rest = left - DELETE
                kept = {r for r in alive if self.cost(i + 1, r) == rest}
                waits = lead and self.lead[i + 1] == rest
                if kept or waits:
                    edits.append("D")
                    alive, lead, left, i = kept, waits, rest, i + 1
                    continue
            kept = {r - 1 for r in alive if r and self.cost(i, r - 1) == left - INSERT}
            if kept:
                edits.append("I")
                alive, lead, left = kept, False, left - INSERT
                continue
            symbol = self.symbols[i]
            keep = TRUNCATED * symbol.isupper()
            kept = {r - 1 for r in alive if r and _wanted(r) == symbol.lower() and self.cost(i + 1, r - 1) == left - keep}
            if lead and symbol.lower() == "s":
                lengths = range(2, self.low[i + 1] + len(self.rows[i + 1]), 2)
                kept |= {r for r in lengths if self.cost(i + 1, r) == left - keep}
            if kept:
                edits.append("K")
            else:
                edits.append("R")
                keep += REROLE
                kept = {r - 1 for r in alive if r and _wanted(r) != symbol.lower() and self.cost(i + 1, r - 1) == left - keep}
            alive, lead, left, i = kept, False, left - keep, i + 1
        return "".join(edits), alive, lead, left


def repair_edits(symbols: str, window: int = WINDOW) -> tuple[int, str]:
    """Cost and edits of the cheapest repair: Keep, Rerole, Delete or Insert by initials, in order;
    of several, the one that comes first in ASCII order."""
    starts = range(0, max(len(symbols), 1), window)
    after, ends = (0.0, math.inf, math.inf, math.inf), []
    table = None
    for start in reversed(starts):
        ends.append(after)
        table = Alignment(symbols[start: start + window], after[:3], after[3], start == starts[-1])
        after = (*table.ends(0), table.lead[0])
    total = left = min(after[0], after[2], after[3])
    kinds, lead, edits = {0, 2}, after[3] == total, []
    for start, after in zip(starts, reversed(ends)):
        if start:
            table = Alignment(symbols[start: start + window], after[:3], after[3], start == starts[-1])
        lengths = range(table.low[0], table.low[0] + len(table.rows[0]))
        alive = {r for r in lengths if (r if r < 3 else 2 - r % 2) in kinds and table.cost(0, r) == left}
        part, kinds, lead, left = table.trace(alive, lead, left)
        edits.append(part)
    return int(total), "".join(edits)


def _repair(symbols: pa.Array) -> pa.Array:
    """Most conversations are alike, so each distinct one is aligned once."""
    edits = {s: repair_edits(s) for s in symbols.unique().to_pylist()}
    found = [edits[s] for s in symbols.to_pylist()]
    return pa.StructArray.from_arrays(
        [pa.array([c for c, _ in found], pa.int64()), pa.array([a for _, a in found], pa.string())], ["cost", "audit"]
    )


class _Repaired:
    """Applies the edits of one conversation to its turns as they pass by, hashing the result."""

    def __init__(self, row: dict) -> None:
        self.row, self.at, self.hash = row, 0, hashlib.sha256()
        self.audit = row["audit"]
        self.remaining = self.length = len(self.audit) - self.audit.count("D")

    def add(self, role: str, text: str) -> None:
        if self.remaining < self.length:
            self.hash.update(b"\n")
        self.remaining -= 1
        self.hash.update(f"{role}:{text}".encode())

    def insert(self) -> None:
        while self.audit[self.at: self.at + 1] == "I":
            self.at += 1
            self.add(_ROLES[_wanted(self.remaining)], "")

    def turn(self, role: str, text: str) -> None:
        self.insert()
        edit = self.audit[self.at]
        self.at += 1
        if edit != "D":
            self.add(role if edit == "K" else _ROLES[_wanted(self.remaining)], text)

    def result(self) -> dict:
        self.insert()
        return {**self.row, "repaired_sha256": self.hash.hexdigest()}


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by conversation and place; place 0 carries the edits. Turns are hashed as they
    pass, so no conversation is held in memory."""
    names = ["conv_id", *_COUNTS, "audit", "repaired_sha256"]
    types = [pa.int64()] * (1 + len(_COUNTS)) + [pa.string()] * 2
    schema = pa.schema(list(zip(names, types)))
    current = None
    for batch in batches:
        done = []
        places, roles, texts = (batch[c].to_pylist() for c in ("place", "role", "text"))
        for i, place in enumerate(places):
            if place:
                current.turn(roles[i], texts[i])
                continue
            if current:
                done.append(current.result())
            current = _Repaired({c: batch[c][i].as_py() for c in names[:-1]})
        if done:
            yield pa.RecordBatch.from_pylist(done, schema)
    if current:
        yield pa.RecordBatch.from_pylist([current.result()], schema)


def marked_turns(turns: DataFrame) -> DataFrame:
    """Turns in order (``place`` from 1) with their first fault and a symbol for the alignment.

    Turns are ordered by ``turn``, null first, then role and text. A turn is blank without any
    visible character, a duplicate if its role and text came before, and truncated if its last
    visible character does not end a sentence. Null role or text is empty.
    """
    order = [F.asc_nulls_first("turn"), "role", "text"]
    rows = turns.select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn")))
    in_turn = Window.partitionBy("conv_id").orderBy(*order, "copy")
    seen = F.rtrim(F.translate("text", "\t\n\x0b\x0c\r", "     "))
    fault = (
        F.when(seen == "", "blank").when(F.col("copy") > 1, "duplicate")
        .when(~F.right(seen, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    initial = F.substring("role", 1, 1)
    symbol = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    return (
        rows.withColumn("copy", copy)
        .select(
            "conv_id", "turn", "role", "text", F.row_number().over(in_turn).cast("bigint").alias("place"), fault.alias("fault"),
            F.lag("turn").over(in_turn).alias("_turn"), F.concat(F.lag(initial).over(in_turn), initial).alias("_pair"),
            (F.row_number().over(in_turn) > 1).alias("_follows"), symbol.alias("_symbol"),
        )
        .select(
            "conv_id", "turn", "place", "role", "text", "fault",
            (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("_turn"))).alias("new_turn"),
            (F.col("_follows") & ~F.col("_pair").isin("su", "ua", "au")).alias("illegal"),
            F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO).when(F.col("fault") == "truncated", F.upper("_symbol"))
            .otherwise(F.col("_symbol")).alias("symbol"),
        )
    )


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults and the cheapest edits that make it sound.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Keeping a turn is free, another role
    costs 1, deleting 2, an empty new turn 5; blank and repeated turns must go, and a truncated
    turn that stays costs 5 more. Returns ``gaps`` (turn numbers missing inside the
    conversation), counts of each fault and of illegal neighbours, ``cost``, ``audit`` (the edits'
    initials) and the SHA-256 of the repaired ``role:text`` lines. With ``conversations``, each of
    their ``conv_id`` gets a row, if only to say that no turn is left.

    The alignment sees one letter per turn; texts only stream past, ordered, in the last step.
    """
    marked = stored(marked_turns(turns), "marked-turns")
    letters = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "symbol"))), lambda t: t["symbol"]), "")
    faults = [F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")]
    plans = (
        marked.groupBy("conv_id").agg(
            F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).alias("gaps"),
            *faults, F.count_if("illegal").alias("illegal"), letters.alias("letters"),
        )
        .withColumn("repair", F.arrow_udf(_repair, "struct<cost:bigint,audit:string>")("letters"))
        .select("conv_id", F.lit(0).cast("bigint").alias("place"), *_COUNTS[:-1], "repair.cost", "repair.audit")
    )
    both = plans.unionByName(marked.select("conv_id", "place", "role", "text"), allowMissingColumns=True)
    types = [f"{c} bigint" for c in ["conv_id", *_COUNTS]] + ["audit string", "repaired_sha256 string"]
    repaired = both.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(_apply, ", ".join(types))
    if conversations is None:
        return repaired
    known = conversations.select(F.col("conv_id").cast("bigint").alias("_id")).distinct()
    return known.join(repaired, F.col("_id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("_id").alias("conv_id"), *[F.coalesce(c, F.lit(0)).alias(c) for c in _COUNTS], F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"),
    )
