"""Toxicity scores from a weighted lexicon matched by an Aho-Corasick automaton.

Texts are folded first: lower case, no accents, look-alike letters of other alphabets and
digits that stand for letters replaced. The lexicon holds words and word beginnings that mark
toxic documents; matches inside exception phrases do not count. The weight found, for the
length of the text, gives the score.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotframe.llm.shared import stored

SAMPLE_DOCS = 20_000  # labelled documents that the lexicon is learned from
MIN_DOCS = 4
MIN_LOG_ODDS = 3.0
PREFIXES = (4, 5, 6, 7)
TOXIC_AT = 0.7

# Letters of other alphabets that look like Latin ones. A capital goes with its small letter,
# unless it looks like another one.
LOOKALIKES = dict(zip("аеорсухіјѕԁһкмтвнгοανερτικυωχ", "aeopcyxijsdhkmtbhroaveptikuwx"))
LOOKALIKE_CAPITALS = dict(zip("ΝΥΒΖΗΜ", "nybzhm"))
# Digits and signs written for letters inside words.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}
_INSIDE = re.compile(r"(?<=[^\W\d_])[013457@$!]+(?=[^\W\d_])|(?<![^\W_])[013457@$](?=[^\W\d_])")
_GAPS = re.compile(r"[^a-zß-￿]+")


def _folds() -> dict[int, str]:
    """Characters and their folded form: accents dropped, look-alikes and wide forms replaced."""
    table = {}
    for code in [*range(0xC0, 0x250), *range(0x1E00, 0x1F00), *range(0xFF21, 0xFF5B)]:
        plain = "".join(c for c in unicodedata.normalize("NFKD", chr(code)) if not unicodedata.combining(c)).lower()
        if plain != chr(code):
            table[code] = plain
    for other, latin in LOOKALIKES.items():
        table[ord(other)] = table[ord(other.upper())] = latin
    table.update({ord(other): latin for other, latin in LOOKALIKE_CAPITALS.items()})
    return table


_FOLDS = _folds()


def fold(text: str) -> str:
    """The text's words in folded letters, with single spaces around each."""
    text = text.translate(_FOLDS) if not text.isascii() else text
    text = _INSIDE.sub(lambda m: "".join(SUBSTITUTES.get(c, c) for c in m[0]), text.lower())
    return " " + _GAPS.sub(" ", text).strip() + " "


@dataclass
class Lexicon:
    """Weights of entries (a leading space marks a word's start, a trailing one its end),
    phrases whose words are harmless, and the score for each amount of weight per length."""

    weights: dict[str, float]
    exceptions: list[str] = field(default_factory=list)
    amounts: list[float] = field(default_factory=lambda: [0.0, 1.0])
    scores: list[float] = field(default_factory=lambda: [0.0, 1.0])

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(entry, (len(entry), weight))
        for phrase in self.exceptions:
            found.add_word(f" {phrase} ", (len(phrase) + 2, None))
        found.make_automaton()
        return found


def amount(automaton: ahocorasick.Automaton, folded: str) -> float:
    """Weight of the entries found outside exception phrases, by the root of the length."""
    if not len(automaton) or len(folded) < 3:
        return 0.0
    hits, safe = {}, []
    for end, (length, weight) in automaton.iter(folded):
        if weight is None:
            safe.append((end - length + 1, end))
        else:  # of entries with the same start, the heaviest counts
            start = end - length + 1
            hits[start] = max(hits.get(start, 0.0), weight)
    safe.sort(reverse=True)
    total, covered = 0.0, 0
    for at in sorted(hits):  # both lists in order of place: one pass, however many matches
        while safe and safe[-1][0] <= at:
            covered = max(covered, safe.pop()[1])
        if at >= covered:
            total += hits[at]
    return total / math.sqrt(1 + folded.count(" ") / 50)


def _features(folded: str) -> set[str]:
    words = set(folded.split())
    return {f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in PREFIXES if len(w) > n}


def _phrases(found: ahocorasick.Automaton, folded: str) -> set[str]:
    """Each word that an entry matches, together with the word before it and with the one after."""
    hits = {end - length + 1 for end, (length, _) in found.iter(folded)} if len(found) else set()
    out: set[str] = set()
    for at in hits:
        end = folded.index(" ", at + 1)
        if at:
            out.add(folded[folded.rindex(" ", 0, at) + 1: end])
        if end + 1 < len(folded):
            out.add(folded[at + 1: folded.index(" ", end + 1)])
    return out


def _count_features(batches: Iterator[pa.RecordBatch], lexicon: Lexicon | None = None) -> Iterator[pa.RecordBatch]:
    """Documents per feature, or per phrase around the lexicon's entries, and label, added up over
    the partition in bounded blocks."""
    counts: tuple[Counter, Counter] = (Counter(), Counter())
    features = partial(_phrases, lexicon.automaton()) if lexicon else _features

    def block() -> pa.RecordBatch:
        names = list(counts[0].keys() | counts[1].keys())
        columns = [pa.array(names)] + [pa.array([c[n] for n in names], pa.int64()) for c in counts]
        return pa.RecordBatch.from_arrays(columns, ["feature", "clean", "toxic"])

    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"].to_pylist()):
            counts[toxic].update(features(fold(text.as_py() or "")))
            if len(counts[0]) + len(counts[1]) > 500_000:
                yield block()
                counts[0].clear(), counts[1].clear()
    yield block()


def learn_lexicon(labelled: DataFrame, exceptions: list[str] | None = None) -> Lexicon:
    """Learn entries, weights and scores from rows with ``text`` and ``toxic`` (0 or 1).

    An entry is a word or word beginning with high log-odds among toxic documents; a longer one
    is dropped where a shorter one does as well. Phrases of an entry and its neighbour that are
    mostly in clean documents, and no more frequent among toxic ones, join the ``exceptions``.
    The lexicon keeps all it learns; the size of the labelled sample bounds it.
    """
    rows = labelled.select("text", "toxic")
    totals = {r[0]: r[1] for r in rows.groupBy("toxic").count().collect()}
    clean, toxic = totals.get(0, 0), totals.get(1, 0)
    if not clean or not toxic:
        return Lexicon({}, exceptions or [], [0.0, 1.0], [toxic / max(clean + toxic, 1)] * 2)
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1.0)) - F.log((F.col("clean") + 0.5) / (clean + 1.0))

    def counted(lexicon: Lexicon | None = None) -> DataFrame:
        counts = rows.mapInArrow(partial(_count_features, lexicon=lexicon), "feature string, clean bigint, toxic bigint")
        return counts.groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))

    best = counted().filter(f"toxic >= {MIN_DOCS}").withColumn("odds", odds).filter(F.col("odds") >= MIN_LOG_ODDS)
    entries = best.collect()
    kept: dict[str, float] = {}
    for row in sorted(entries, key=lambda r: (len(r["feature"].rstrip()), r["feature"])):
        word = row["feature"].rstrip()
        shorter = max((kept.get(word[:n], 0.0) for n in range(2, len(word))), default=0.0)
        if row["odds"] > shorter + 0.7 or not shorter:
            kept[row["feature"] if row["feature"].rstrip()[1:] not in kept else word] = row["odds"]
    harmless = counted(Lexicon(kept)).filter(f"clean >= {MIN_DOCS} and clean > toxic").filter(odds <= 0)
    phrases = [r["feature"] for r in harmless.orderBy(F.desc("clean"), "feature").collect()]
    lexicon = Lexicon(kept, list(dict.fromkeys([*(exceptions or []), *phrases])))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = lexicon.automaton()
        for batch in batches:
            amounts = [amount(found, fold(t.as_py() or "")) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([pa.array(amounts, pa.float64()), batch["toxic"]], ["amount", "toxic"])

    # Share of toxic documents by amount, made monotone; the classes are few and fixed.
    step = F.floor(F.least(F.col("amount"), F.lit(20.0)) * 2).cast("int")
    table = defaultdict(lambda: [0, 0])
    for at, label, n in rows.mapInArrow(measure, "amount double, toxic int").groupBy(
        F.when(F.col("amount") > 0, step + 1).otherwise(0), "toxic"
    ).count().collect():
        table[at][label] += n
    blocks: list[list[float]] = []
    for at in sorted(table):
        n, t = sum(table[at]), table[at][1]
        blocks.append([t + 0.5 * toxic / (clean + toxic), n + 0.5, at, at])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] >= blocks[-1][0] / blocks[-1][1]:
            t, n, _, last = blocks.pop()
            blocks[-1] = [blocks[-1][0] + t, blocks[-1][1] + n, blocks[-1][2], last]
    lexicon.amounts = [0.0 if at == 0 else at / 2 - 0.49 for b in blocks for at in dict.fromkeys((b[2], b[3]))]
    lexicon.scores = [b[0] / b[1] for b in blocks for _ in dict.fromkeys((b[2], b[3]))]
    return lexicon


def toxicity(lexicon: Lexicon, text: str = "text") -> Column:
    """Score of a text column from 0 to 1; null counts as empty."""

    def run(texts: pa.Array) -> pa.Array:
        found = lexicon.automaton()
        amounts = [amount(found, fold(t.as_py() or "")) for t in texts]
        return pa.array(np.interp(amounts, lexicon.amounts, lexicon.scores))

    return F.arrow_udf(run, "double")(F.col(text))


def held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the fold that models never learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def score_documents(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCS) -> DataFrame:
    """Learn from at most ``sample`` labelled documents outside the held-out third, then score
    every document. Documents without text score as those without any match."""
    chosen = labels.filter("toxic in (0, 1) and doc_id is not null").filter(~held_out(3, 1))
    chosen = chosen.select("doc_id", F.col("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    labelled = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled-texts")
    score = toxicity(learn_lexicon(labelled))
    rated = docs.select("doc_id", F.coalesce(held_out(3, 1), F.lit(False)).alias("held_out"), score.alias("score"))
    return rated.withColumn("predicted", (F.col("score") >= TOXIC_AT).cast("int"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity scores of all documents."""
    return score_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
