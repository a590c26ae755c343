"""Readers for the scanner's tables, each with a fixed schema.

Every reader selects and casts the declared columns, so downstream plans see
stable types and Catalyst can prune unused columns down to the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

POLL_CYCLES = StructType(
    [
        StructField("cycle_id", LongType()),
        StructField("scanner_id", LongType()),
        StructField("cycle_no", IntegerType()),
        StructField("started_at", TimestampType()),
        StructField("frame_ts", LongType()),
        StructField("regions", ArrayType(LongType())),
        StructField("stored_as", StringType()),
        StructField("written_at", TimestampType()),
    ]
)

# The archive layout: one row per order item as fetched, before any dedup.
ORDER_SNAPSHOTS = StructType(
    [
        StructField("cycle_id", LongType()),
        StructField("region_id", LongType()),
        StructField("region_rank", IntegerType()),
        StructField("page_no", IntegerType()),
        StructField("item_pos", IntegerType()),
        StructField("order_id", StringType()),
        StructField("type_id", IntegerType()),
        StructField("station_id", LongType()),
        StructField("volume_entered", IntegerType()),
        StructField("volume", IntegerType()),
        StructField("min_volume", IntegerType()),
        StructField("buy", BooleanType()),
        StructField("price", DoubleType()),
        StructField("issued_date", StringType()),
        StructField("duration", StringType()),
        StructField("archived_at", TimestampType()),
    ]
)

FEED_PAGES = StructType(
    [
        StructField("cycle_id", LongType()),
        StructField("region_id", LongType()),
        StructField("page_no", IntegerType()),
        StructField("url", StringType()),
        StructField("fetched_at", TimestampType()),
        StructField("body", StringType()),
    ]
)

# Marks of archived cycles whose manifest and rows are all in.
ARCHIVE_CLOSINGS = StructType([StructField("cycle_id", LongType()), StructField("closed_at", TimestampType())])

ITEM_TYPES = StructType(
    [
        StructField("type_id", IntegerType()),
        StructField("type_name", StringType()),
        StructField("group_name", StringType()),
        StructField("category", StringType()),
        StructField("unit_volume", DoubleType()),
        StructField("published", BooleanType()),
    ]
)

REGIONS = StructType(
    [
        StructField("region_id", LongType()),
        StructField("region_name", StringType()),
        StructField("faction", StringType()),
    ]
)

STATIONS = StructType(
    [
        StructField("station_id", LongType()),
        StructField("region_id", LongType()),
        StructField("station_name", StringType()),
        StructField("kind", StringType()),
    ]
)

# The order book: one row per order id, as the scanner stores it.
BOOK = StructType(
    [
        StructField("type_id", IntegerType()),
        StructField("region_id", LongType()),
        StructField("station_id", LongType()),
        StructField("id", StringType()),
        StructField("volume_entered", IntegerType()),
        StructField("volume", IntegerType()),
        StructField("min_volume", IntegerType()),
        StructField("buy", BooleanType()),
        StructField("price", DoubleType()),
        StructField("issued_date", StringType()),
        StructField("duration", StringType()),
    ]
)

BOOK_COLUMNS = [f.name for f in BOOK.fields]

# Value columns an order item carries besides its id and its position.
ORDER_VALUE_COLUMNS = [
    "type_id",
    "station_id",
    "volume_entered",
    "volume",
    "min_volume",
    "buy",
    "price",
    "issued_date",
    "duration",
]

SCHEMAS = {
    "poll_cycles": POLL_CYCLES,
    "order_snapshots": ORDER_SNAPSHOTS,
    "archive_closings": ARCHIVE_CLOSINGS,
    "feed_pages": FEED_PAGES,
    "item_types": ITEM_TYPES,
    "regions": REGIONS,
    "stations": STATIONS,
}


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order, cast to the declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` (``<base_dir>/<name>.parquet``)."""
    path = os.path.join(base_dir, f"{name}.parquet")
    return conform(spark.read.parquet(path), SCHEMAS[name])


def poll_cycles(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "poll_cycles")


def order_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "order_snapshots")


def archive_closings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "archive_closings")


def feed_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feed_pages")


def item_types(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "item_types")


def regions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "regions")


def stations(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "stations")
