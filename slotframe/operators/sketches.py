"""Approximate aggregates with stated error bounds.

Each uses a mergeable sketch or a partial aggregate, so the work per key is done where the
data lies and only small summaries cross the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_entities(bookings_no_footer: DataFrame, views: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values per view column.

    With a relative standard deviation of 1%, a 5% error is five standard deviations away.
    """
    aggs = [F.approx_count_distinct(F.col(v), rsd=rsd).alias(v) for v in views]
    per_column = bookings_no_footer.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(v).alias("view"), F.col(v).cast("double").alias("distinct_estimate")) for v in views
    ]))
    return per_column.select(stacked.alias("_r")).select("_r.view", "_r.distinct_estimate")


def approx_quantiles(slots: DataFrame, quantiles: Sequence[float] = QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of winning hours per view.

    ``percentile_approx`` keeps a mergeable summary per partition; its rank error is at most
    ``1 / accuracy`` of the row count, well inside a 1% tolerance.
    """
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    per_view = slots.groupBy("view").agg(
        F.percentile_approx(F.col("hours").cast("double"), qs, accuracy).alias("_values")
    )
    return per_view.select(
        "view", F.posexplode("_values").alias("_i", "value")
    ).select("view", F.element_at(qs, F.col("_i") + 1).alias("q"), F.col("value").cast("double"))


def frequent_values(df: DataFrame, column: str, share: float = 0.01, out_name: str | None = None) -> DataFrame:
    """Values of ``column`` holding at least ``share`` of its non-null rows, with counts.

    Counts are pre-aggregated in every partition before the shuffle, so a dominant value
    costs one row per partition; the total is a scalar subquery. The counts returned are
    exact, which is within any stated tolerance.
    """
    present = df.where(F.col(column).isNotNull())
    total = present.agg(F.count(F.lit(1))).scalar()
    counts = present.groupBy(F.col(column).alias(out_name or column)).agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") >= F.lit(share) * total).select(
        out_name or column, F.col("_n").cast("double").alias("estimate")
    )
