"""Quality rules: word and repetition counts, and bands of zstandard compression ratios."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotframe.llm.shared import text_slices, word_hashes, word_spans
from slotframe.llm.tokens import drop_encoder

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW = 5
SYMBOLS = b"#*$%&|<>"
CHUNK_BYTES = 4096
MAX_BAD_CHUNKS = 0.25
# Highest ratio of plain prose by size, as (log2 of bytes, ratio); straight lines between.
HIGHEST_RATIO = ((6, 2.0), (8, 2.1), (9, 2.12), (10, 2.18), (11, 2.25), (12, 2.37), (13, 2.49), (14, 2.56), (16, 2.72), (20, 3.1))
# Lowest ratio by size; shorter texts hardly compress, so they have no lower limit.
LOWEST_RATIO = ((8.99, 0.0), (9, 1.25), (12, 1.4), (20, 1.5))

_RESULT = (
    "struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,"
    "ratio:double,bad_chunks:double,base_failed:boolean,kept:boolean>"
)


def in_band(size: int, ratio: float, highest=HIGHEST_RATIO, lowest=LOWEST_RATIO) -> bool:
    """Whether a text of ``size`` bytes compresses about as well as prose of that size."""
    at = math.log2(max(size, 1))
    return np.interp(at, *zip(*lowest)) <= ratio <= np.interp(at, *zip(*highest))


def repeated_words(hashes: np.ndarray, rows: np.ndarray, n_rows: int, window: int = WINDOW) -> np.ndarray:
    """Words per row inside a window of words that its row holds at least twice."""
    n = len(hashes) - window + 1
    if n <= 0:
        return np.zeros(n_rows, np.int64)
    keys = rows[:n].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    for i in range(window):
        keys = (keys ^ hashes[i: i + n]) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(29)
    whole = np.flatnonzero(rows[:n] == rows[window - 1:])
    order = whole[np.argsort(keys[whole], kind="stable")]
    same = keys[order][1:] == keys[order][:-1]
    found = np.zeros(len(order), bool)
    found[1:] |= same
    found[:-1] |= same
    edges = np.zeros(len(hashes) + 1, np.int64)
    edges[order[found]] += 1
    edges[order[found] + window] -= 1
    covered = np.cumsum(edges[:-1]) > 0
    return np.bincount(rows[covered], minlength=n_rows)


def _measure(texts: pa.Array) -> pa.Array:
    drop_encoder()
    press = zstandard.ZstdCompressor(level=3)

    def ratio(piece: bytes) -> float:
        return len(piece) / len(press.compress(piece))

    parts = []
    for _first, _end, offsets, data in text_slices(texts):
        n = len(offsets) - 1
        starts, ends, rows = word_spans(data, offsets)
        n_words = np.bincount(rows, minlength=n)
        # Code points are the bytes that do not continue one.
        points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
        chars = np.bincount(rows, weights=points[ends] - points[starts], minlength=n).astype(np.int64)
        repeats = repeated_words(word_hashes(data, starts, ends), rows, n)
        symbols, lines, ratios, bad = [], [], [], []
        for a, b in zip(offsets[:-1], offsets[1:]):
            text = data[a:b].tobytes()
            symbols.append(len(text) - len(text.translate(None, SYMBOLS)))
            filled = [line for line in text.split(b"\n") if line.strip()]
            lines.append(len(filled) - len(set(filled)))
            whole = ratio(text) if text else 1.0
            chunks = [text[i: i + CHUNK_BYTES] for i in range(0, len(text), CHUNK_BYTES)] if len(text) > CHUNK_BYTES else []
            out = sum(len(c) for c in chunks if not in_band(len(c), ratio(c)))
            ratios.append(whole)
            bad.append(out / len(text) if text else 0.0)
        failed = (n_words < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * n_words)
        sizes = np.diff(offsets)
        kept = [not f and in_band(s, r) and c <= MAX_BAD_CHUNKS for f, s, r, c in zip(failed, sizes, ratios, bad)]
        columns = [n_words, chars, symbols, lines, repeats, ratios, bad, failed, kept]
        types = [pa.int64()] * 5 + [pa.float64()] * 2 + [pa.bool_()] * 2
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "ratio", "bad_chunks", "base_failed", "kept"]
        parts.append(pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([]))


def quality(text: str = "text") -> F.Column:
    """Measures and verdict of a text column, as one struct.

    Counts: words, their code points, symbol characters, lines equal to an earlier line, and
    words in five-word windows that occur twice. A text fails the base rules with under ten
    words or with over a fifth of its words repeated. It is kept if it passes them, its
    compression ratio lies within the band for its size, and so do the fixed chunks that make
    up three quarters of it. Null counts as empty, which fails.
    """
    return F.arrow_udf(_measure, _RESULT)(F.col(text))


def document_quality(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per document with its measures and ``kept``."""
    named = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "ratio", "bad_chunks"]
    return docs.select("doc_id", quality(text).alias("q")).select("doc_id", *[F.col(f"q.{n}").alias(n) for n in named[1:]])


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that pass, with all their columns."""
    return docs.filter(quality(text).getField("kept"))


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures and verdicts of all documents."""
    return document_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"))
