"""First-seen dedup of fetched orders and the duplicate report.

Within one cycle the scanner keeps the first copy of every order id in
arrival order (region rank, page, item position), across all regions of the
cycle, and ignores later copies even when their values differ. Dedup resets
each cycle.

Plan: one hash exchange on ``order_id``. Every later step that groups by
``(cycle_id, order_id)`` or by ``order_id`` alone reuses that partitioning,
so dedup, the duplicate report and the per-id history of an order cost one
shuffle together. ``row_number() == 1`` lets Spark insert a
``WindowGroupLimit`` that drops losing copies before the sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookflow.sources.tables import ORDER_VALUE_COLUMNS

ARRIVAL = ["region_rank", "page_no", "item_pos"]

FIRST_SEEN_COLUMNS = ["cycle_id", "order_id", "region_id", *ARRIVAL, *ORDER_VALUE_COLUMNS]


# Rows that one task sorts by order id. More rows make more tasks, not larger ones.
ROWS_PER_TASK = 250_000


def order_tasks(snapshots: DataFrame) -> int:
    """Tasks among which to deal order rows. Counting a stored table reads no rows."""
    return max(snapshots.sparkSession.sparkContext.defaultParallelism, -(-snapshots.count() // ROWS_PER_TASK))


def by_order_id(snapshots: DataFrame, tasks: int | None = None) -> DataFrame:
    """Hash-partition order rows by ``order_id`` for the per-id steps that follow."""
    return snapshots.repartition(tasks or order_tasks(snapshots), "order_id")


def first_seen(snapshots: DataFrame, columns: list[str] = FIRST_SEEN_COLUMNS) -> DataFrame:
    """One row per ``(cycle_id, order_id)``: the copy that arrived first.

    Exact copies of a row share one arrival position, so any of them is the
    same first-seen row. ``archived_at`` is dropped.
    """
    w = Window.partitionBy("cycle_id", "order_id").orderBy(*ARRIVAL)
    return (
        snapshots.select(*columns)
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def distinct_positions(snapshots: DataFrame) -> DataFrame:
    """Drop exact repeats of a fetched row (same cycle and arrival position)."""
    return snapshots.dropDuplicates(["cycle_id", *ARRIVAL])


def duplicate_orders(snapshots: DataFrame) -> DataFrame:
    """Order ids delivered more than once in a cycle, with the kept copy's place.

    ``values_differ`` compares every value column of each copy with the
    first-seen copy, two NULLs counting as equal.
    """
    rows = snapshots.dropDuplicates(["order_id", "cycle_id", *ARRIVAL])
    w = Window.partitionBy("cycle_id", "order_id")
    first = F.min_by(F.struct("region_id", *ARRIVAL, *ORDER_VALUE_COLUMNS), F.struct(*ARRIVAL))
    ranked = rows.withColumn("_first", first.over(w))
    differs = F.lit(False)
    for c in ORDER_VALUE_COLUMNS:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_first.{c}"))
    return (
        ranked.groupBy("cycle_id", "order_id")
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("region_id").alias("regions"),
            F.first("_first.region_id").alias("winner_region_id"),
            F.first("_first.page_no").alias("winner_page_no"),
            F.first("_first.item_pos").alias("winner_item_pos"),
            F.max(differs).alias("values_differ"),
        )
        .where(F.col("copies") > 1)
    )
