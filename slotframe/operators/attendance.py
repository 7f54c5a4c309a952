"""The bookings that a person can really attend on a day when some of them overlap."""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_DAY = "staff string, date date, minutes int, offered bigint, attended array<struct<source:string,row_no:bigint>>"
_SCHEMA = pa.schema([
    ("staff", pa.string()), ("date", pa.date32()), ("minutes", pa.int32()), ("offered", pa.int64()),
    ("attended", pa.list_(pa.struct([("source", pa.string()), ("row_no", pa.int64())]))),
])


def longest_without_overlap(times: list[tuple[int, int]]) -> tuple[int, list[int]]:
    """Greatest total length of intervals that do not overlap, and the places of one such choice.

    ``times`` are (end, start) in ascending order; one may start when another ends. For each
    interval in turn, the best total up to its end either leaves it out or adds its length to
    the best total up to its start.
    """
    ends = [end for end, _ in times]
    best, before = [0], []
    for i, (end, start) in enumerate(times):
        before.append(bisect.bisect_right(ends, start, 0, i))
        best.append(max(best[i], best[before[i]] + end - start))
    chosen, i = [], len(times)
    while i:
        if best[i] == best[i - 1]:
            i -= 1
        else:
            chosen.append(i - 1)
            i = before[i - 1]
    return best[-1], chosen[::-1]


def _choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by person, day, end and start; one day of one person is held at a time."""

    def day(key, rows) -> dict:
        minutes, chosen = longest_without_overlap([(end, start) for end, start, _, _ in rows])
        return {
            "staff": key[0], "date": key[1], "minutes": minutes, "offered": sum(n for *_, n in rows),
            "attended": [rows[i][2] for i in chosen],
        }

    key, rows = None, []
    for batch in batches:
        done = []
        columns = (batch[c].to_pylist() for c in ("staff", "date", "end", "start", "booking", "alike"))
        for staff, date, end, start, booking, alike in zip(*columns):
            if key != (staff, date):
                if rows:
                    done.append(day(key, rows))
                key, rows = (staff, date), []
            rows.append((end, start, booking, alike))
        if done:
            yield pa.RecordBatch.from_pylist(done, _SCHEMA)
    if rows:
        yield pa.RecordBatch.from_pylist([day(key, rows)], _SCHEMA)


def best_compatible_bookings(valid: DataFrame) -> DataFrame:
    """Per person and day the set of bookings without overlap that has the most minutes.

    ``valid`` holds each booking once; those without a person or with an end not after the start
    are left out. ``offered`` counts the person's bookings of the day. Bookings with the same times
    can stand in for each other, so one of them (the first in source order) is kept with their
    number. That happens before the shuffle and leaves at most one row for each pair of minutes,
    however many bookings a placeholder name has on a day.
    """
    times = (
        valid.where("Staff is not null and End > Start")
        .groupBy(F.col("Staff").alias("staff"), F.col("Date").alias("date"), F.col("End").alias("end"), F.col("Start").alias("start"))
        .agg(F.min(F.struct("source", "row_no")).alias("booking"), F.count("*").alias("alike"))
    )
    return times.repartition("staff", "date").sortWithinPartitions("staff", "date", "end", "start").mapInArrow(_choose, _DAY)
