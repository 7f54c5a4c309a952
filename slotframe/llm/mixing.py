"""Mix sources to target token shares by entropy balancing.

Every document gets a rate, the copies it should have on average. Among all rates between
zero and a highest number of copies whose words meet each source's target, those closest to
one copy each (in relative entropy) are an exponential tilt of the document's size. Newton
steps on the dual find one multiplier per source; each step is one aggregate over all sizes.
Rates are then rounded to whole copies, passing the error on from document to document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotframe.llm.shared import WORD, numbered, stored

MAX_COPIES = 3
WEIGHTS = (1, 2, 3)
NEWTON_STEPS = 30
TOLERANCE = 1e-4
GROUP_DOCS = 1_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Target words per source: shares of all words by weight, at most ``max_copies`` times the
    source's own, the excess shared again by weight.

    Weights repeat over the sources in code point order, null last. The limit that each source
    meets first orders them; running sums then give the common level at which all words are
    dealt out. Works on one row per source.
    """
    totals = sizes.groupBy("source_key").agg(
        F.first("source").alias("source"), F.sum("size").alias("source_size"), F.count("*").alias("docs")
    )
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    known = totals.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(max_copies))
    known = known.withColumn("full_at", F.col("most") / F.col("weight"))
    order = Window.orderBy("full_at", "source_key")
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - (F.sum("most").over(order) - F.col("most"))
    open_weight = F.sum("weight").over(everything) - (F.sum("weight").over(order) - F.col("weight"))
    level = known.withColumn("level", left / open_weight)
    common = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "source_key", "level"))).over(everything)
    return level.withColumn("target", F.least("most", common["level"] * F.col("weight"))).select(
        "source_key", "source_size", "docs", "target", "most"
    )


def _rate(multiplier: str, size: str, mean: str, most: int) -> F.Column:
    """Copies of a document: one at multiplier zero, never above ``most``."""
    tilt = F.exp(F.least(F.greatest(F.col(multiplier) * F.col(size) / F.col(mean), F.lit(-500.0)), F.lit(500.0)))
    return most / (1 + (most - 1) / tilt)


def balance(sizes: DataFrame, targets: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """Add each source's ``multiplier``, by Newton steps that stay inside a bracket.

    Ends only when every source meets its target. Should Newton steps not get there, the bracket
    is halved instead, which must: the words taken grow steadily with the multiplier.
    """
    counts = stored(sizes.filter("size > 0").groupBy("source_key", "size").agg(F.count("*").alias("n")), "mix-sizes")
    full = F.col("target") >= F.col("most") * (1 - 1e-9)
    state = targets.select(
        "*", (F.col("source_size") / F.col("docs")).alias("mean"),
        F.when(full, 1e12).otherwise(0.0).alias("multiplier"), F.lit(-1e6).alias("low"), F.lit(1e6).alias("high"), full.alias("done"),
    )
    state = stored(state, "mix-state")
    for steps in count():
        rate = _rate("multiplier", "size", "mean", max_copies)
        words = F.col("n") * F.col("size") * rate
        slope = words * (1 - rate / max_copies) * F.col("size") / F.col("mean")
        # Decimal sums do not depend on the order of rows, so reruns take the same steps.
        exact = [F.sum(c.cast("decimal(28,6)")).cast("double").alias(n) for c, n in ((words, "words"), (slope, "slope"))]
        sums = counts.join(state.filter("not done"), "source_key").groupBy("source_key").agg(*exact)
        next_state = state.join(sums, "source_key", "left")
        over = F.col("words") > F.col("target")
        near = F.coalesce(F.abs(F.col("words") - F.col("target")) <= TOLERANCE * F.col("target"), F.lit(True))
        low, high = F.when(over, F.col("low")).otherwise(F.col("multiplier")), F.when(over, F.col("multiplier")).otherwise(F.col("high"))
        step = F.col("multiplier") + F.try_divide(F.col("target") - F.col("words"), F.col("slope"))
        # Outside the bracket, or where the curve is flat, go halfway, at most doubling.
        half = F.when(over, F.greatest((low + high) / 2, 2 * high - 1)).otherwise(F.least((low + high) / 2, 2 * low + 1))
        moved = F.when((step > low) & (step < high), step).otherwise(half) if steps < NEWTON_STEPS else (low + high) / 2
        stay = F.col("done") | near | (moved == F.col("multiplier"))
        state = stored(next_state.select(
            "source_key", "source_size", "docs", "target", "most", "mean",
            F.when(stay, F.col("multiplier")).otherwise(moved).alias("multiplier"),
            F.when(stay, F.col("low")).otherwise(low).alias("low"), F.when(stay, F.col("high")).otherwise(high).alias("high"), stay.alias("done"),
        ), "mix-state")
        if state.filter("not done").isEmpty():
            break
    return state


def _round(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Round rates up or down so that the words of each group stay at their sum; groups come
    sorted, the largest documents first, so the last errors are small."""
    group, owed = None, 0.0
    for batch in batches:
        copies = []
        for key, size, rate in zip(*[batch[c].to_pylist() for c in ("group", "size", "rate")]):
            if key != group:
                group, owed = key, 0.0
            whole = int(rate)
            owed += (rate - whole) * size
            if size and owed >= size / 2 and rate > whole:
                whole, owed = whole + 1, owed - size
            copies.append(whole)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(copies, pa.int32())], [*batch.schema.names, "copies"])


def mix(docs: DataFrame, max_copies: int = MAX_COPIES, weights: tuple[int, ...] = WEIGHTS, row: str | None = None) -> DataFrame:
    """Copies of every document in a mix that has as many words as the documents together.

    Returns ``doc_id``, ``size`` (words, null text: none), ``source_size``, ``target`` (words
    wanted from its source), ``taken`` (words taken), ``copies`` and ``rate``. Documents without
    words are taken once. The result depends on the rows alone, so reruns agree. ``row`` may name
    a column of unique numbers, returned as ``row``.
    """
    key = F.when(F.col("source").isNull(), F.lit("")).otherwise(F.concat(F.lit("="), F.col("source")))
    sizes = stored(docs.select(
        "doc_id", (F.col(row) if row else F.lit(0)).cast("bigint").alias("row"), "source", key.alias("source_key"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size")
    ), "mix-documents")
    sources = balance(sizes, source_targets(sizes, weights, max_copies), max_copies)
    rated = sizes.drop("source").join(sources, "source_key").select(
        "doc_id", "row", "size", "source_size", "target",
        F.when(F.col("size") == 0, 1.0).otherwise(_rate("multiplier", "size", "mean", max_copies)).alias("rate"),
        F.xxhash64("source_key", F.pmod(F.xxhash64("doc_id", "size"), F.ceil(F.col("docs") / GROUP_DOCS))).alias("group"),
    )
    ordered = rated.repartition("group").sortWithinPartitions("group", F.desc("size"), F.xxhash64("doc_id"), "doc_id", "row")
    rounded = ordered.mapInArrow(_round, "doc_id bigint, row bigint, size bigint, source_size bigint, target double, rate double, group bigint, copies int")
    columns = ["doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies", "rate"]
    return rounded.select(*columns, *(["row"] if row else []))


def take_copies(docs: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """The mix itself: every row as often as it is taken, with all its columns. Rows with a null
    or repeated doc_id count one by one."""
    rows, row = numbered(docs, "numbered-texts")
    taken = mix(rows, max_copies, row=row).filter("copies > 0")
    taken = taken.select(F.col("row").alias(row), F.sequence(F.lit(1), "copies").alias("copies"))
    joined = rows.join(taken, row)
    return joined.select(*[rows[c] for c in docs.columns], F.explode(taken["copies"]).alias(row)).drop(row)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents mixed to the default source weights."""
    return mix(spark.read.parquet(f"{sf_dir}/documents.parquet"))
