"""Log-likelihood of texts under a subword lattice model learned from the corpus.

A word is any path through a lattice of vocabulary pieces; its probability is the sum over all
paths, by the forward recursion in log space. Piece probabilities start from the scores of an
existing vocabulary and are re-estimated on the distinct words of the corpus. One more path
leads over the whole word, with the weight that its count in the corpus gives it, so frequent
words are scored by their counts and new ones by their pieces. All probabilities sum to one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotframe.llm.shared import _BYTE_CODES, _splitmix, stored, text_slices, word_hashes, word_spans
from slotframe.llm.tokens import tokenizer_path
from slotframe.llm.toxicity import held_out

VOCABULARY = "piece_bpe_32k.model"
DISCOUNT = 0.75  # taken from each word's count and given to new words
FREQUENT = 1 << 17  # words with at least this share of all tokens are at most as many
ESTIMATES = 2
BLOCK_WORDS = 100_000
WINDOW = 1 << 14  # bytes of a long word whose pieces are looked up at a time
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class HashTable:
    """Finds the positions of many 64-bit keys at once; -1 where a key is missing."""

    def __init__(self, keys: np.ndarray) -> None:
        self.tables, left = [], np.arange(len(keys), dtype=np.int32)
        while len(left) or not self.tables:
            bits = max(4, (4 * len(left)).bit_length())
            shift = np.uint64(64 - bits)
            multiplier = _splitmix(np.array([len(self.tables) + 1], np.uint64))[0] | np.uint64(1)
            slots = np.full(1 << bits, -1, np.int32)
            at = ((keys[left] * multiplier) >> shift).astype(np.int64)
            slots[at] = left
            held = np.zeros(1 << bits, np.uint64)
            held[slots >= 0] = keys[slots[slots >= 0]]
            self.tables.append((multiplier, shift, held, slots))
            left = left[slots[at] != left]

    def find(self, keys: np.ndarray) -> np.ndarray:
        found = np.full(len(keys), -1, np.int32)
        for multiplier, shift, held, slots in self.tables:
            at = ((keys * multiplier) >> shift).astype(np.int64)
            hit = (held[at] == keys) & (slots[at] >= 0)
            found = np.where(hit, slots[at], found)
        return found


def _log_add(a: float, b: float) -> float:
    """Log of the sum of two numbers given as logs, of which at most one is minus infinity."""
    return a + math.log1p(math.exp(b - a)) if a > b else b + math.log1p(math.exp(a - b))


class Lattice:
    """Pieces of UTF-8 with log-probabilities; a leading space marks the start of a word.

    Pieces that start a word share one distribution, those that go on, and the end of the word,
    another. Every single byte is a piece, so every word has a path.
    """

    def __init__(self, pieces: list[bytes], scores: np.ndarray) -> None:
        self.pieces, self.scores = pieces, scores
        self.starting = np.array([p[:1] == b" " for p in pieces] + [False])
        self.tables: dict[int, tuple[HashTable, np.ndarray]] = {}
        sizes = np.array([len(p) for p in pieces])
        for size in np.unique(sizes):
            numbers = np.flatnonzero(sizes == size)
            letters = np.frombuffer(b"".join(pieces[i] for i in numbers), np.uint8).reshape(-1, size)
            hashes = np.zeros(len(numbers), np.uint64)
            for column in range(size):
                hashes = hashes * _MULTIPLIER + _BYTE_CODES[letters[:, column]]
            self.tables[int(size)] = HashTable(hashes), numbers.astype(np.int32)

    @classmethod
    def from_vocabulary(cls, path: str) -> "Lattice":
        """Pieces of a sentencepiece model. Its scores rank the pieces; by Zipf's law a piece's
        probability starts as the inverse of its rank."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ranked = sorted(range(model.get_piece_size()), key=lambda i: -model.get_score(i))
        weights: dict[bytes, float] = {}
        for rank, i in enumerate(ranked, 1):
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)):
                weights.setdefault(model.id_to_piece(i).replace("▁", " ").encode(), 1 / rank)
        least = 1 / (10 * len(ranked))
        for byte in range(256):
            weights.setdefault(bytes([byte]), least)
        weights = {p: w for p, w in weights.items() if b" " not in p[1:]}
        lattice = cls(list(weights), np.zeros(len(weights) + 1))
        lattice.estimate(np.array([*weights.values(), 1.0]))
        return lattice

    def estimate(self, counts: np.ndarray) -> None:
        """Set the scores from (expected) counts; the last count is that of word ends."""
        counts = counts + 1e-3
        totals = np.where(self.starting, counts[self.starting].sum(), counts[~self.starting].sum())
        self.scores = np.log(counts / totals)

    def _arcs(self, codes: np.ndarray, first: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and number of all pieces that begin in one window of a word, by start."""
        starts, ends, pieces = [], [], []
        hashes = np.zeros(min(WINDOW, len(codes) - first), np.uint64)
        for size in range(1, max(self.tables) + 1):
            hashes = hashes[: len(codes) - first - size + 1]
            hashes = hashes * _MULTIPLIER + codes[first + size - 1: first + size - 1 + len(hashes)]
            if not len(hashes):
                break
            if size in self.tables:
                table, numbers = self.tables[size]
                at = table.find(hashes)
                hit = np.flatnonzero(at >= 0)
                starts.append(hit + first)
                ends.append(hit + first + size)
                pieces.append(numbers[at[hit]])
        order = np.argsort(np.concatenate(starts), kind="stable")
        return np.concatenate(starts)[order], np.concatenate(ends)[order], np.concatenate(pieces)[order]

    def run_one(self, word: bytes, expect: np.ndarray | None = None) -> float:
        """``run`` for a single word, in time and memory proportional to its length."""
        codes = _BYTE_CODES[np.frombuffer(b" " + word, np.uint8)]
        n, windows = len(codes), range(0, len(codes), WINDOW)
        forward = [-math.inf] * (n + 1)
        forward[0] = 0.0
        for first in windows:
            starts, ends, pieces = self._arcs(codes, first)
            for start, end, score in zip(starts.tolist(), ends.tolist(), self.scores[pieces].tolist()):
                forward[end] = _log_add(forward[end], forward[start] + score)
        if expect is not None:
            backward = [-math.inf] * (n + 1)
            backward[n] = 0.0
            for first in reversed(windows):
                starts, ends, pieces = self._arcs(codes, first)
                onward = []
                for start, end, score in zip(starts[::-1].tolist(), ends[::-1].tolist(), self.scores[pieces[::-1]].tolist()):
                    onward.append(forward[start] + score + backward[end] - forward[n])
                    backward[start] = _log_add(backward[start], score + backward[end])
                np.add.at(expect, pieces[::-1], np.exp(onward))
            expect[-1] += 1
        return forward[n] + self.scores[-1]

    def run(self, words: list[bytes], expect: np.ndarray | None = None) -> np.ndarray:
        """Natural log-probability of each word; adds expected piece counts to ``expect``."""
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        result = np.zeros(len(words))
        order = np.argsort(sizes, kind="stable")
        edges = np.flatnonzero(np.diff(sizes[order], prepend=-1, append=-1))
        for a, b in zip(edges[:-1], edges[1:]):
            rows = order[a:b]
            n = int(sizes[rows[0]])
            if len(rows) < n // 2:  # array steps over so few words cost more than they save
                result[rows] = [self.run_one(words[i], expect) for i in rows]
                continue
            letters = np.frombuffer(b"".join([b" " + words[i] for i in rows]), np.uint8).reshape(-1, n)
            codes = np.ascontiguousarray(_BYTE_CODES[letters].T)
            forward = np.full((n + 1, len(rows)), -np.inf)
            forward[0] = 0
            arcs = []
            for i in range(n):
                hashes = np.zeros(len(rows), np.uint64)
                for size in range(1, min(max(self.tables), n - i) + 1):
                    hashes = hashes * _MULTIPLIER + codes[i + size - 1]
                    if size not in self.tables:
                        continue
                    table, numbers = self.tables[size]
                    at = table.find(hashes)
                    hit = np.flatnonzero(at >= 0)
                    if len(hit):
                        piece = numbers[at[hit]]
                        forward[i + size, hit] = np.logaddexp(forward[i + size, hit], forward[i, hit] + self.scores[piece])
                        if expect is not None:
                            arcs.append((i, size, hit, piece))
            result[rows] = forward[n] + self.scores[-1]
            if expect is not None:
                backward = np.full((n + 1, len(rows)), -np.inf)
                backward[n] = 0
                for i, size, hit, piece in reversed(arcs):
                    onward = self.scores[piece] + backward[i + size, hit]
                    backward[i, hit] = np.logaddexp(backward[i, hit], onward)
                    expect += np.bincount(piece, np.exp(forward[i, hit] + onward - forward[n, hit]), len(expect))
                expect[-1] += len(rows)
        return result


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of each slice of text with their counts, in all and in training rows."""
    for batch in batches:
        training = batch["training"].to_numpy(zero_copy_only=False)
        for first, end, offsets, data in text_slices(batch["text"]):
            starts, ends, rows = word_spans(data, offsets)
            hashes, at, groups, counts = np.unique(word_hashes(data, starts, ends, lower=True), return_index=True, return_inverse=True, return_counts=True)
            trained = np.bincount(groups, training[first:end][rows], len(hashes)).astype(np.int64)
            text = data.tobytes().lower()
            words = [text[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())]
            columns = [pa.array(hashes.view(np.int64)), pa.array(words, pa.binary()), pa.array(counts), pa.array(trained)]
            yield pa.RecordBatch.from_arrays(columns, ["hash", "word", "seen", "c"])


def _in_blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= size:
            yield pa.Table.from_batches(held)
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held)


def learn_pieces(words: DataFrame, lattice: Lattice, rounds: int = ESTIMATES) -> Lattice:
    """Re-estimate the piece probabilities on all distinct training words, each counted once.

    Every task sends one list of expected counts, as long as the vocabulary.
    """
    training = words.filter("c > 0").select("word")
    for _ in range(rounds):
        def expected(batches: Iterator[pa.RecordBatch], lattice: Lattice = lattice) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(len(lattice.pieces) + 1)
            for table in _in_blocks(batches, BLOCK_WORDS):
                lattice.run(table["word"].to_pylist(), counts)
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["piece", "n"])

        sums = training.mapInArrow(expected, "piece bigint, n double").groupBy("piece").agg(F.sum("n").alias("n")).toPandas()
        counts = np.zeros(len(lattice.pieces) + 1)
        counts[sums["piece"].to_numpy(np.int64)] = sums["n"]
        lattice.estimate(counts)
    return lattice


def score_texts(docs: DataFrame, training: F.Column, vocabulary: str) -> DataFrame:
    """Score every text with the lattice model and with a smoothed word count model.

    Tokens are the lower-cased words and one end per text. Returns ``doc_id``, ``n_tokens``,
    ``n_known`` (seen in training), ``train_tokens``, ``base_score`` (log10, word counts with 0.1
    added) and ``score`` (log10 probability of the text). Null texts are empty.

    Words with a large share of all tokens are few by definition and go to every task; the
    others, none of which is frequent, are looked up by a join.
    """
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.coalesce(training, F.lit(True)).alias("training"))
    counted = rows.select("text", "training").mapInArrow(_count_words, "hash bigint, word binary, seen bigint, c bigint")
    words = stored(counted.groupBy("hash", "word").agg(F.sum("seen").alias("seen"), F.sum("c").alias("c")), "corpus-words")
    sums = words.agg(F.sum("seen"), F.sum("c"), F.count_if(F.col("c") > 0)).first()
    ends = rows.filter("training").count()
    seen, known_words = sums[0] or 0, sums[2]
    total, distinct = (sums[1] or 0) + ends, known_words + (ends > 0)
    lattice = learn_pieces(words, Lattice.from_vocabulary(vocabulary))
    new_share = (DISCOUNT * known_words + 1) / (total + 2)
    base_total = total + 0.1 * (distinct + 1)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _in_blocks(batches, BLOCK_WORDS):
            c = table["c"].to_numpy()
            by_count = np.log(np.maximum(c - DISCOUNT, 1e-300) / (total + 2))
            score = np.logaddexp(by_count, math.log(new_share) + lattice.run(table["word"].to_pylist())) / math.log(10)
            columns = [table["hash"].combine_chunks(), table["seen"].combine_chunks(), table["c"].combine_chunks(), pa.array(score.astype(np.float32))]
            yield pa.RecordBatch.from_arrays(columns, ["hash", "seen", "c", "word_score"])

    rated = stored(words.mapInArrow(rate, "hash bigint, seen bigint, c bigint, word_score float"), "rated-words")
    often = F.col("seen") * FREQUENT >= seen
    top = rated.filter(often).toPandas()
    top_keys = top["hash"].to_numpy(np.int64).view(np.uint64)
    top_c, top_score = top["c"].to_numpy(np.int64), top["word_score"].to_numpy(np.float64)
    end_base, end_score = math.log10((ends + 0.1) / base_total), math.log10((ends + 1) / (total + 2))
    frequent = docs.sparkSession.sparkContext.broadcast((top_keys, np.log10((top_c + 0.1) / base_total), top_score, top_c > 0))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per text one row with its sums over frequent words, and one for each other word."""
        keys, base, score, known = frequent.value
        table = HashTable(keys)
        for batch in batches:
            ids = batch["row"].to_numpy()
            for first, end, offsets, data in text_slices(batch["text"]):
                starts, ends_, at = word_spans(data, offsets)
                hashes = word_hashes(data, starts, ends_, lower=True)
                n = end - first
                place = table.find(hashes)
                hit = place >= 0
                doc, found = at[hit], place[hit]
                own = [
                    batch["doc_id"].slice(first, n), pa.array(np.bincount(at, minlength=n) + 1),
                    pa.array(np.bincount(doc, known[found], n).astype(np.int64) + int(ends > 0)),
                    pa.array(np.bincount(doc, base[found], n) + end_base), pa.array(np.bincount(doc, score[found], n) + end_score),
                ]
                sums_ = pa.StructArray.from_arrays(own, ["doc_id", "n_tokens", "n_known", "base", "score"])
                rare = len(hashes) - len(found)
                row = np.concatenate((ids[first:end], ids[first:end][at[~hit]]))
                # Texts need no word; their keys are spread so that they do not meet in one task.
                word = np.concatenate((_splitmix(ids[first:end].view(np.uint64)), hashes[~hit])).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(word), pa.concat_arrays([sums_, pa.nulls(rare, sums_.type)])], ["row", "hash", "own"])

    own_type = "struct<doc_id:bigint,n_tokens:bigint,n_known:bigint,base:double,score:double>"
    looked = rows.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint"), "text").mapInArrow(
        look_up, f"row bigint, hash bigint, own {own_type}"
    )
    joined = looked.join(rated.filter(~often).select("hash", "c", "word_score"), "hash", "left")
    base_word = F.log10((F.coalesce("c", F.lit(0)) + 0.1) / base_total)
    own = F.col("own").isNotNull()
    return joined.groupBy("row").agg(
        F.max("own.doc_id").alias("doc_id"), F.max("own.n_tokens").alias("n_tokens"),
        F.sum(F.when(own, F.col("own.n_known")).otherwise((F.col("c") > 0).cast("bigint"))).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        F.sum(F.when(own, F.col("own.base")).otherwise(base_word)).alias("base_score"),
        F.sum(F.when(own, F.col("own.score")).otherwise(F.col("word_score").cast("double"))).alias("score"),
    ).drop("row")


def text_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-likelihood of all documents, learned from nine tenths of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    scored = score_texts(docs, ~held_out(10, 0), tokenizer_path(VOCABULARY))
    return scored.select("doc_id", held_out(10, 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
