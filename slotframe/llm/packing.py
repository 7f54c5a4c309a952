"""Pack documents into training sequences of a fixed length.

Only documents longer than a sequence are cut. Pieces are dealt to tasks by a hash, so each task
sees the same mix of lengths however the table is stored, and packs its share best-fit. Sequences
that can still be merged travel on as single items to a later round.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotframe.llm.shared import stored
from slotframe.llm.tokens import task_encoder, tokenizer_path

SEQUENCE_TOKENS = 2048
END_TOKEN = 0
TOKENIZER = "byte_bpe_50k.json"
TASK_ITEMS = 16_384  # items that one task packs together, on average
_PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
_BINS = "bin bigint, used int, items array<bigint>, lengths array<int>"


def cut_lengths(total: int, limit: int) -> list[int]:
    """Piece lengths of a document: full pieces, the first shorter if they do not come out even."""
    rest = total % limit
    return ([rest] if rest else []) + [limit] * (total // limit)


def document_pieces(docs: DataFrame, definition: str, limit: int = SEQUENCE_TOKENS, end: int = END_TOKEN) -> DataFrame:
    """Token pieces of every document: its ids, then the end id, cut only beyond ``limit``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = task_encoder(definition)
        tail = np.array([end], "<u4").tobytes()
        for batch in batches:
            rows: list[tuple] = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encoder.encode(text.as_py() or "") + tail
                start = 0
                for piece, length in enumerate(cut_lengths(len(ids) // 4, limit)):
                    crc = zlib.crc32(ids[4 * start: 4 * (start + length)])
                    rows.append((doc, piece, start, length, crc))
                    start += length
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(run, _PIECES)


def best_fit(sizes: list[int], limit: int) -> list[list[int]]:
    """Group item numbers into bins of at most ``limit``: largest first, each into the fullest
    bin that still has room."""
    bins: list[list[int]] = []
    room: list[tuple[int, int]] = []  # (free space, bin), sorted
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        at = bisect.bisect_left(room, (sizes[item], -1))
        if at < len(room):
            free, number = room.pop(at)
            bins[number].append(item)
        else:
            free, number = limit, len(bins)
            bins.append([item])
        if free > sizes[item]:
            bisect.insort(room, (free - sizes[item], number))
    return bins


def _pack(limit: int):
    """Pack the bins of one partition as items, all together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = [row for batch in batches for row in zip(*[batch[c].to_pylist() for c in ("used", "items", "lengths")])]
        bins = []
        for group in best_fit([i[0] for i in items], limit):
            used = sum(items[i][0] for i in group)
            bins.append((used, *[[x for i in group for x in items[i][k]] for k in (1, 2)]))
        columns = [
            pa.array([b[1][0] for b in bins], pa.int64()), pa.array([b[0] for b in bins], pa.int32()),
            pa.array([b[1] for b in bins], pa.list_(pa.int64())), pa.array([b[2] for b in bins], pa.list_(pa.int32())),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["bin", "used", "items", "lengths"])

    return run


def pack_items(items: DataFrame, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign items (``item``, a unique number, and ``length``) to sequences of ``limit``.

    Returns ``item``, ``sequence_id`` (the number of the first item in it) and the gapless
    ``offset``. Best-fit leaves each task at most one sequence that is no more than half full, and
    two fuller ones never fit together. So only those few, and as many of the emptiest others,
    can still be merged; they are packed again until one task holds them all.
    """
    whole = items.filter(F.col("length") >= limit).select(
        "item", F.col("item").alias("sequence_id"), F.lit(0).cast("bigint").alias("offset")
    )
    open_bins = items.filter(F.col("length") < limit).select(
        F.col("item").alias("bin"), F.col("length").cast("int").alias("used"), F.array("item").alias("items"),
        F.array(F.col("length").cast("int")).alias("lengths"),
    )
    finished, left = [], open_bins.count()
    while True:
        tasks = -(-left // TASK_ITEMS)
        dealt = open_bins.repartition(tasks, "bin") if tasks > 1 else open_bins.repartition(1)
        packed = stored(dealt.mapInArrow(_pack(limit), _BINS), "packing-round")
        half_empty = packed.filter(F.col("used") * 2 <= limit).count() if tasks > 1 else 0
        if not half_empty:
            finished.append(packed)
            break
        left = 2 * half_empty
        last = packed.select("used", "bin").orderBy("used", "bin").limit(left).agg(F.max(F.struct("used", "bin"))).first()[0]
        mergeable = (F.col("used") < last["used"]) | ((F.col("used") == last["used"]) & (F.col("bin") <= last["bin"]))
        finished.append(packed.filter(~mergeable))
        open_bins = packed.filter(mergeable)
    bins = finished[0]
    for more in finished[1:]:
        bins = bins.unionByName(more)
    before = F.expr("transform(lengths, (n, i) -> aggregate(slice(lengths, 1, i), 0L, (s, x) -> s + x))")
    placed = bins.select("bin", F.explode(F.arrays_zip("items", before.alias("offsets"))).alias("p"))
    return placed.select(F.col("p.items").alias("item"), F.col("bin").alias("sequence_id"), F.col("p.offsets").alias("offset")).unionByName(whole)


def pack_documents(docs: DataFrame, definition: str, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of every document, with its sequence and place.

    A null text is empty and still has its end id, so every row of ``docs`` is in some
    sequence; repeated rows are packed as often as they occur.
    """
    pieces = stored(document_pieces(docs, definition, limit).withColumn("item", F.monotonically_increasing_id()), "token-pieces")
    return pieces.join(pack_items(pieces.select("item", "length"), limit), "item").select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def read_definition(name: str, folder: str | None = None) -> str:
    """A tokenizer file's text, read once where the job starts."""
    with open(tokenizer_path(name, folder), encoding="utf-8") as file:
        return file.read()


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), read_definition(TOKENIZER))
