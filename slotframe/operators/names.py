"""Names that differ by one typing error.

Comparing all names with each other is hopeless for many names, so each kind of error is turned
into an equality. Two names differ in one replaced character if they are equal without it, at the
same place; in one added character if the longer one without it is the shorter one; in a swap if
one with two neighbours swapped is the other. Every match of these joins is a pair: no candidates
are made that a later check would drop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotframe.functions import scalars
from slotframe.session import shared_dir


def name_counts(valid: DataFrame, views: Sequence[str]) -> DataFrame:
    """Bookings per view and normalised name: without surrounding white space, lower case, and
    not empty. ``valid`` holds each booking once."""
    pairs = F.explode(F.array(*[F.struct(F.lit(v).alias("view"), F.col(v).alias("name")) for v in views]))
    exact = valid.select(pairs.alias("_p")).where("_p.name is not null").groupBy("_p.view", "_p.name").agg(F.count("*").alias("bookings"))
    return (
        exact.withColumn("name", F.lower(scalars.strip_ws("name"))).where("name <> ''")
        .groupBy("view", "name").agg(F.sum("bookings").alias("bookings"))
    )


def _per_place(names: DataFrame, last: Column, changed) -> DataFrame:
    """A row for each place of a name up to ``last``, with what ``changed`` makes of it."""
    placed = names.where(last >= 1).withColumn("place", F.explode(F.sequence(F.lit(1), last)))
    return placed.withColumn("key", changed(F.col("name"), F.col("place")))


def _before(name: Column, place: Column) -> Column:
    return name.substr(F.lit(1), place - 1)


def _from(name: Column, place: Column) -> Column:
    return name.substr(place, F.length(name))


def one_error_apart(names: DataFrame) -> DataFrame:
    """Pairs of names of one view that become equal by adding, removing or replacing one character
    or by swapping two neighbours, and whose ASCII digits read the same.

    ``names`` has ``view``, ``name`` and ``bookings``, each name once per view. Digits tell rooms and
    groups apart, so a wrong digit is another name and not an error. Returns each pair once, the
    smaller name first.
    """
    shared_dir(names.sparkSession)  # checkpoints go to the shared folder
    # Names are far fewer than bookings; every join below starts from them.
    known = names.withColumn("digits", F.regexp_replace("name", "[^0-9]", "")).checkpoint()
    length = F.length("name")
    without = _per_place(known, length, lambda name, at: F.concat(_before(name, at), _from(name, at + 1)))
    swapped = _per_place(
        known, length - 1, lambda name, at: F.concat(_before(name, at), name.substr(at + 1, F.lit(1)), name.substr(at, F.lit(1)), _from(name, at + 2))
    )
    whole = known.withColumn("key", F.col("name"))

    def match(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
        a = left.select("view", "digits", *on, F.struct("name", "bookings").alias("a"))
        b = right.select("view", "digits", *on, F.struct("name", "bookings").alias("b"))
        return a.join(b, ["view", "digits", *on]).where("a.name <> b.name").select(
            "view", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )

    found = match(without, without, ["place", "key"]).unionByName(match(without, whole, ["key"])).unionByName(match(swapped, whole, ["key"]))
    return found.distinct().select(
        "view", F.col("a.name").alias("name"), F.col("b.name").alias("other_name"),
        F.col("a.bookings").alias("bookings"), F.col("b.bookings").alias("other_bookings"),
    )
