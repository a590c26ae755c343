"""Archived order rows in a catalogue table that is bucketed by order id.

Dedup, clashes, lifetimes and changes of orders all group rows by order id. From the plain
archive each of these jobs shuffles every row first. Here the rows are shuffled once, as they are
added, and the jobs read them in place: ``ArchiveReplay(..., by_order=True)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def add_snapshots(snapshots: DataFrame, table: str, buckets: int = 200) -> None:
    """Append rows to the table, which is created with so many buckets.

    Choose the buckets so that one holds a few hundred MB of the whole archive.
    """
    placed = snapshots.repartition(buckets, "order_id")
    placed.write.mode("append").bucketBy(buckets, "order_id").sortBy("order_id").saveAsTable(table)


def read_snapshots(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table)
