"""Readers for the stored tables, each with an explicit schema.

Reading with a fixed schema keeps column pruning and filter pushdown at the Parquet scan,
and gives a missing optional column (for example a sheet without ``Students``) as nulls
instead of a failed plan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BOOKINGS_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("row_no", T.LongType()),
    T.StructField("Date", T.DateType()),
    T.StructField("Start", T.IntegerType()),
    T.StructField("End", T.IntegerType()),
    T.StructField("Weekday", T.StringType()),
    T.StructField("Subject", T.StringType()),
    T.StructField("Module", T.StringType()),
    T.StructField("Task", T.StringType()),
    T.StructField("Gp", T.StringType()),
    T.StructField("Venue", T.StringType()),
    T.StructField("Staff", T.StringType()),
    T.StructField("Students", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

BOOKING_FILES_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("header", T.ArrayType(T.StringType())),
    T.StructField("file_bytes", T.LongType()),
])

CALENDAR_PAGES_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("text", T.StringType()),
])

VIEW_TEMPLATES_SCHEMA = T.StructType([
    T.StructField("view", T.StringType()),
    T.StructField("template", T.StringType()),
    T.StructField("count_column", T.StringType()),
])

SCHEMAS = {
    "bookings": BOOKINGS_SCHEMA,
    "booking_files": BOOKING_FILES_SCHEMA,
    "calendar_pages": CALENDAR_PAGES_SCHEMA,
    "view_templates": VIEW_TEMPLATES_SCHEMA,
}

BOOKING_COLUMNS = [f.name for f in BOOKINGS_SCHEMA.fields]


def table_path(base_dir: str, name: str) -> str:
    """Location of a stored table: a Parquet file or folder named after it."""
    path = os.path.join(base_dir, f"{name}.parquet")
    if os.path.exists(path) or "://" in base_dir:
        return path
    return os.path.join(base_dir, name)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_bookings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "bookings")


def read_booking_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "booking_files")


def read_calendar_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "calendar_pages")


def read_view_templates(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "view_templates")
