"""Booking files sent in again under any name: pairs that share much of the smaller one's bookings.

Comparing all files that hold a common booking would compare nearly all files. Instead, a file that
shares at least half of its bookings with another must share one of its rarest half (and one
more), so only those are looked up among the bookings of larger files. Bookings that many files
hold are common, come last in that order and seldom matter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotframe.operators.versions import COMPARED_COLUMNS
from slotframe.session import shared_dir


def _booking_code(columns: Sequence[str]) -> F.Column:
    """128 bits that tell bookings apart; a null differs from every value."""
    parts = [part for c in columns for part in (F.col(c), F.col(c).isNull())]
    return F.struct(F.xxhash64(*parts).alias("a"), F.xxhash64(F.lit(1), *reversed(parts)).alias("b"))


def resubmitted_files(valid: DataFrame, columns: Sequence[str] = COMPARED_COLUMNS) -> DataFrame:
    """Pairs of files that share at least half of the smaller one's different bookings.

    Bookings are the same if ``columns`` are equal, nulls included; position does not matter.
    Returns each pair once, the smaller name first, with the number of different bookings of each
    file and of those in both.
    """
    shared_dir(valid.sparkSession)  # checkpoints go to the shared folder
    held = valid.select("source", _booking_code(columns).alias("code")).distinct().checkpoint()
    sizes = held.groupBy("source").agg(F.count("*").alias("size"))
    # A booking of one file alone takes its place among the rarest but finds no partner.
    common = held.groupBy("code").agg(F.count("*").alias("files"))
    rarest = Window.partitionBy("source").orderBy("files", "code")
    placed = (
        held.join(common, "code").join(sizes, "source").withColumn("place", F.row_number().over(rarest))
        .where("files > 1").withColumn("file", F.struct("size", "source")).select("file", "code", "place").checkpoint()
    )
    small = placed.where(F.col("place") <= F.floor(F.col("file.size") / 2) + 1).select(F.col("file").alias("small"), "code")
    pairs = small.join(placed.select(F.col("file").alias("large"), "code"), "code").where("small < large").select("small", "large").distinct()
    shared = (
        pairs.join(placed.select(F.col("file").alias("small"), "code"), "small")
        .join(placed.select(F.col("file").alias("large"), "code"), ["large", "code"])
        .groupBy("small", "large").agg(F.count("*").alias("shared"))
        .where(F.col("shared") * 2 >= F.col("small.size"))
    )
    one, other = (F.struct(F.col(f"{side}.source").alias("source"), F.col(f"{side}.size").alias("size")) for side in ("small", "large"))
    return shared.select(F.least(one, other).alias("a"), F.greatest(one, other).alias("b"), "shared").select(
        "a.source", F.col("b.source").alias("other_source"), F.col("a.size").alias("bookings"), F.col("b.size").alias("other_bookings"), "shared"
    )
