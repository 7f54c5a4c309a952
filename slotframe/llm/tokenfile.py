"""Token files with random access to every token.

Ids are stored as directly addressable codes: the lowest eight bits of every id form the
first level, the next eight bits of those ids that need them the second, and so on. A bitmap
on each level marks the ids that continue, and a directory of running counts finds their
place on the next level, so one token is read without decoding any other.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotframe.llm.packing import read_definition
from slotframe.llm.shared import stored
from slotframe.llm.tokens import task_encoder

END_TOKEN = 1
TOKENIZER = "word_bpe_49k.json"
SEGMENT_TOKENS = 1 << 20
RANK_BITS = 512
_HEAD = b"DAC1"
_SEGMENTS = "part int, segment int, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, codes binary"
_READ = "part int, segment int, doc_id bigint, inner bigint, n_tokens bigint, ids_crc32 bigint"


def encode_ids(ids: np.ndarray) -> bytes:
    """Codes of unsigned 32-bit ids: per level its size, values, continuation bits and ranks."""
    levels, rest = [], ids.astype(np.uint32)
    while True:
        more = rest > 0xFF
        bits = np.packbits(more, bitorder="little")
        bits = np.append(bits, np.zeros(-len(bits) % (RANK_BITS // 8), np.uint8))
        ones = np.bitwise_count(bits.reshape(-1, RANK_BITS // 8)).sum(axis=1, dtype=np.uint32)
        ranks = np.concatenate((np.zeros(1, "<u4"), np.cumsum(ones, dtype=np.uint32)))[:-1].astype("<u4")
        levels.append(struct.pack("<I", len(rest)) + (rest & 0xFF).astype(np.uint8).tobytes() + bits.tobytes() + ranks.tobytes())
        if not more.any():
            return _HEAD + bytes([len(levels)]) + b"".join(levels)
        rest = rest[more] >> 8


class TokenCodes:
    """Reads codes written by ``encode_ids``: any token by position, a range, or all."""

    def __init__(self, codes: bytes) -> None:
        if codes[:4] != _HEAD:
            raise ValueError("not a token code file")
        self.levels, at = [], 5
        for _ in range(codes[4]):
            n = struct.unpack_from("<I", codes, at)[0]
            blocks = -(-n // RANK_BITS)
            values = np.frombuffer(codes, np.uint8, n, at + 4)
            bits = np.frombuffer(codes, np.uint8, blocks * RANK_BITS // 8, at + 4 + n)
            ranks = np.frombuffer(codes, "<u4", blocks, at + 4 + n + len(bits))
            self.levels.append((values, bits, ranks))
            at += 4 + n + len(bits) + 4 * blocks

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < len(self):
            raise IndexError(i)
        value = 0
        for level, (values, bits, ranks) in enumerate(self.levels):
            value |= int(values[i]) << (8 * level)
            if not bits[i >> 3] >> (i & 7) & 1:
                break
            first = i // RANK_BITS * (RANK_BITS // 8)
            before = np.bitwise_count(bits[first: i >> 3]).sum(dtype=np.int64)
            i = int(ranks[i // RANK_BITS]) + int(before) + (int(bits[i >> 3]) & ((1 << (i & 7)) - 1)).bit_count()
        return value

    def all(self) -> np.ndarray:
        """Every id, as unsigned 32-bit integers."""
        above = np.zeros(0, np.uint32)
        for values, bits, _ranks in reversed(self.levels):
            ids = values.astype("<u4")
            if len(above):
                ids[np.unpackbits(bits, count=len(values), bitorder="little").view(bool)] |= above << np.uint32(8)
            above = ids
        return above


def write_token_files(docs: DataFrame, definition: str, end: int = END_TOKEN, name: str = "token-files") -> DataFrame:
    """Write the ids of all documents, each followed by ``end``, in ascending doc_id order.

    The table holds one row per segment of about a million tokens: its place (part, segment),
    its documents with their lengths, and the codes. A document is never split between
    segments. Null texts are empty; rows without doc_id come first. Codes are stored as they are,
    without compression over them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, tail = task_encoder(definition), np.array([end], "<u4").tobytes()
        part, segment, ids, names = 0, 0, [], []

        def flush() -> pa.RecordBatch:
            values = [part, segment, sum(map(len, ids)) // 4, names, [len(i) // 4 for i in ids], encode_ids(np.frombuffer(b"".join(ids), "<u4"))]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(values, types)], ["part", "segment", "n_tokens", "doc_ids", "lengths", "codes"]
            )

        held = 0
        for batch in batches:
            part = batch["part"][0].as_py() if len(batch) else part
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                found = encoder.encode(text.as_py() or "") + tail
                if ids and held + len(found) > 4 * SEGMENT_TOKENS:
                    yield flush()
                    segment, ids, names, held = segment + 1, [], [], 0
                ids.append(found)
                names.append(doc)
                held += len(found)
        if ids:
            yield flush()

    ordered = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.withColumn("part", F.spark_partition_id()).mapInArrow(run, _SEGMENTS), name, "none")


def segment_starts(files: DataFrame) -> DataFrame:
    """Per segment its place, its tokens and how many tokens come before it (``first``).

    Running totals over the parts, then inside each part: no step orders all segments at once.
    """
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("n")).withColumn(
        "part_start", F.coalesce(F.sum("n").over(before.orderBy("part")), F.lit(0))
    )
    inside = F.coalesce(F.sum("n_tokens").over(before.partitionBy("part").orderBy("segment")), F.lit(0))
    starts = files.select("part", "segment", "n_tokens", inside.alias("segment_start")).join(parts.drop("n"), "part")
    return starts.select("part", "segment", "n_tokens", (F.col("part_start") + F.col("segment_start")).alias("first"))


def read_token_files(files: DataFrame) -> DataFrame:
    """Read the files back: per document its global ``start``, length and the CRC of its ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                part, segment, docs, lengths = (batch[c][row].as_py() for c in ("part", "segment", "doc_ids", "lengths"))
                ids = TokenCodes(batch["codes"][row].as_buffer().to_pybytes()).all()
                ends = np.cumsum(lengths)
                starts = ends - lengths
                crcs = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends)]
                columns = [[part] * len(docs), [segment] * len(docs), docs, starts, lengths, crcs]
                types = [pa.int32(), pa.int32()] + [pa.int64()] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types)], ["part", "segment", "doc_id", "inner", "n_tokens", "ids_crc32"]
                )

    return (
        files.mapInArrow(run, _READ)
        .join(segment_starts(files).drop("n_tokens"), ["part", "segment"])
        .select("doc_id", (F.col("first") + F.col("inner")).alias("start"), "n_tokens", "ids_crc32")
    )


def tokens_at(files: DataFrame, positions: DataFrame) -> DataFrame:
    """Look tokens up in the files by their place among all tokens.

    ``positions`` has a column ``position``, counted from 0; repeated ones count once. Returns
    ``position`` and ``token`` for those that exist. Only segments that hold a wanted token are
    opened, and in them no token but the wanted ones is decoded.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                codes = TokenCodes(batch["codes"][row].as_buffer().to_pybytes())
                first, wanted = batch["first"][row].as_py(), batch["positions"][row].values
                found = [codes[i - first] for i in wanted.to_pylist()]
                yield pa.RecordBatch.from_arrays([wanted, pa.array(found, pa.int64())], ["position", "token"])

    # Segments and positions meet on stretches of the token line, never all with all.
    last = F.col("first") + F.col("n_tokens") - 1
    stretches = F.sequence(F.expr(f"first div {SEGMENT_TOKENS}"), F.floor(last / SEGMENT_TOKENS))
    segments = segment_starts(files).withColumn("stretch", F.explode(stretches))
    wanted = positions.filter("position >= 0").select(F.col("position").cast("bigint")).distinct()
    placed = wanted.withColumn("stretch", F.expr(f"position div {SEGMENT_TOKENS}")).join(segments, "stretch")
    placed = placed.filter((F.col("position") >= F.col("first")) & (F.col("position") <= last))
    # A list holds distinct places of one stretch in one segment, so its length is bounded.
    lists = placed.groupBy("part", "segment", "first", "stretch").agg(F.collect_list("position").alias("positions"))
    return files.select("part", "segment", "codes").join(lists, ["part", "segment"]).select("codes", "first", "positions").mapInArrow(
        run, "position bigint, token bigint"
    )


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write token files of all documents and list what they hold."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return read_token_files(write_token_files(docs, read_definition(TOKENIZER)))
