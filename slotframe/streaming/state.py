"""Durable state for micro-batch upserts on plain Parquet tables.

State tables are partitioned by a hash bucket of their key. A micro-batch touches only the
buckets its own keys fall in: tables are recomputed for those buckets and swapped in with
dynamic partition overwrite. Every step is a function of durable state, so a batch replayed
after a failure (same batch id, same input) rewrites the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET = "bucket"
# Buckets of a state table. The count is fixed for the life of a state folder (rows are
# found by their bucket), so pick it once for the data size: about one bucket per few
# hundred megabytes of state.
DEFAULT_BUCKETS = 64


def bucket_of(*cols: str, buckets: int = DEFAULT_BUCKETS) -> Column:
    """Stable hash bucket of the given key columns."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(buckets)).cast("int")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A state table, or an empty one with its schema before the first write."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def touched_buckets(df: DataFrame) -> list[int]:
    """Distinct buckets of a micro-batch: at most the number of buckets."""
    return sorted(r[0] for r in df.select(BUCKET).distinct().collect())


def in_buckets(df: DataFrame, buckets: Sequence[int]) -> DataFrame:
    """Rows of the given buckets; on a partitioned table the filter prunes partitions."""
    return df.where(F.col(BUCKET).isin(*buckets))


LIVE = "_live"


def replace_buckets(
    rows: DataFrame, path: str, buckets: Sequence[int], schema: T.StructType, reads_itself: bool = True
) -> None:
    """Make the stored buckets ``buckets`` hold exactly ``rows`` (which carry ``bucket``).

    Each rewritten bucket also gets one tombstone row, so a bucket that ends up empty is
    still overwritten. When ``rows`` is computed from the table it replaces, it is
    checkpointed first, so the write never reads the folder it overwrites. The dynamic
    overwrite swaps the buckets in when the job commits.
    """
    spark = rows.sparkSession
    names = schema.fieldNames()
    live = rows.select(*names).withColumn(LIVE, F.lit(True))
    stones = spark.createDataFrame([(b,) for b in buckets], T.StructType([T.StructField(BUCKET, T.IntegerType())]))
    tombstones = stones.select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields if f.name != BUCKET],
        BUCKET,
    ).select(*names).withColumn(LIVE, F.lit(False))
    frozen = live.unionByName(tombstones)
    if reads_itself:
        frozen = frozen.checkpoint(eager=True)
    (
        frozen.repartition(BUCKET).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BUCKET)
        .parquet(path)
    )


def current(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A derived state table as it stands, without tombstones."""
    stored = T.StructType([*schema.fields, T.StructField(LIVE, T.BooleanType())])
    return read_or_empty(spark, path, stored).where(F.col(LIVE)).drop(LIVE)


def with_bucket(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(BUCKET, T.IntegerType())])
