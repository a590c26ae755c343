"""Stored tables: market history, order versions and archives.

Parquet has no multi-table transactions, so every write here is replayable:

* History is partitioned by ``(region_id, datetime)`` and written with dynamic
  partition overwrite. Writing a frame again rewrites exactly its partitions,
  so a replayed cycle never duplicates rows.
* Archives and rejects are partitioned by cycle and written the same way.

The order book has its own module, ``stored_book``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from bookflow.operators.stats import HISTORY_COLUMNS
from bookflow.sources.tables import BOOK, conform

HISTORY_TYPES = {
    "type_id": "int",
    "region_id": "bigint",
    "station_id": "bigint",
    "datetime": "bigint",
    "all_volume": "bigint",
    "buy_volume": "bigint",
    "sell_volume": "bigint",
    "max_buy": "decimal(15,4)",
    "min_sell": "decimal(15,4)",
    "buy_stddev": "decimal(15,4)",
    "sell_stddev": "decimal(15,4)",
    "all_avg": "decimal(15,4)",
    "buy_avg": "decimal(15,4)",
    "sell_avg": "decimal(15,4)",
    "all_count": "bigint",
    "buy_count": "bigint",
    "sell_count": "bigint",
}


def history_ddl() -> str:
    return ", ".join(f"{c} {HISTORY_TYPES[c]}" for c in HISTORY_COLUMNS)


def spread(df: DataFrame, *partition: str) -> DataFrame:
    """Cluster rows by their partition for a write, in tasks of even size.

    A partition with much data is written by several tasks, small ones share one.
    """
    return df.hint("rebalance", *map(F.col, partition))


def write_history(frame: DataFrame, path: str) -> None:
    """Append frames to the history table at ``path``; a replayed frame replaces itself.

    Rows are clustered by their partition before the write, so partitions
    don't fall apart into many small files.
    """
    (
        spread(frame.select(*HISTORY_COLUMNS), "region_id", "datetime")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("region_id", "datetime")
        .parquet(path)
    )


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read the history table back in its declared column order and types."""
    df = spark.read.schema(history_ddl()).parquet(path)
    return df.select([F.col(c).cast(HISTORY_TYPES[c]).alias(c) for c in HISTORY_COLUMNS])


def compact_history(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Rewrite the history at ``path`` into ``target`` with few, large files.

    The rewrite goes to a new location; readers switch to ``target`` only
    after the write job committed, so they never see a partial rewrite.
    Partitions become ``region_id`` only.
    """
    rows = read_history(spark, path)
    (
        spread(rows, "region_id")
        .sortWithinPartitions("region_id", "datetime", "type_id", "station_id")
        .write.mode("errorifexists")
        .partitionBy("region_id")
        .parquet(target)
    )
    back = spark.read.schema(history_ddl()).parquet(target)
    return back.select([F.col(c).cast(HISTORY_TYPES[c]).alias(c) for c in HISTORY_COLUMNS])


def read_versions(spark: SparkSession, path: str) -> DataFrame:
    """Order versions with the time span in which the book shows each."""
    schema = StructType([*BOOK.fields, StructField("valid_from", LongType()), StructField("valid_to", LongType())])
    return conform(spark.read.schema(schema).parquet(path), schema)


def write_archive(rows: DataFrame, path: str) -> None:
    """Append typed order rows to the archive, partitioned by cycle.

    Dynamic partition overwrite makes a repeated cycle replace itself, so the
    archive holds every cycle exactly once.
    """
    (
        spread(rows, "cycle_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("cycle_id")
        .parquet(path)
    )


ARCHIVE_COLUMNS = [
    ("cycle_id", "bigint"),
    ("region_id", "bigint"),
    ("region_rank", "int"),
    ("page_no", "int"),
    ("item_pos", "int"),
    ("order_id", "string"),
    ("type_id", "int"),
    ("station_id", "bigint"),
    ("volume_entered", "int"),
    ("volume", "int"),
    ("min_volume", "int"),
    ("buy", "boolean"),
    ("price", "double"),
    ("issued_date", "string"),
    ("duration", "string"),
]


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    ddl = ", ".join(f"{c} {t}" for c, t in ARCHIVE_COLUMNS)
    df = spark.read.schema(ddl).parquet(path)
    return df.select([F.col(c).cast(t).alias(c) for c, t in ARCHIVE_COLUMNS])


def write_quarantine(rejects: DataFrame, path: str) -> None:
    """Write rejected pages or items with their reasons, partitioned by cycle."""
    (
        spread(rejects, "cycle_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("cycle_id")
        .parquet(path)
    )
