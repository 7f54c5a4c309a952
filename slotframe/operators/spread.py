"""Dealing rows over tasks in numbers that follow the size of the input.

A shuffle has as many tasks as the session sets, whatever it moves. On large tables each task then
sorts more than its memory holds and writes it to disk again. Here larger inputs get more tasks, so
a task's share stays the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

# Stored bytes for each task. Bookings take about a tenth of their shuffled size in Parquet.
TASK_BYTES = 4 << 20
_UNKNOWN = 1 << 62


def tasks_for(rows: DataFrame) -> int:
    """Tasks that ``rows`` need by Spark's estimate of their size; 0 where it has none."""
    size = int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return 0 if size >= _UNKNOWN else -(-size // TASK_BYTES)


def spread(rows: DataFrame, *keys: str | Column, tasks: int | None = None) -> DataFrame:
    """Rows with equal ``keys`` in one task, over the session's number of tasks or more if ``rows``
    need more (``tasks``, where the caller knows them from the input)."""
    needed = tasks_for(rows) if tasks is None else tasks
    if needed > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return rows.repartition(needed, *keys)
    return rows.repartition(*keys)
