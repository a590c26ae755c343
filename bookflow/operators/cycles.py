"""Cycle manifests: ordering, polled regions, fetch counts and timing.

Manifests are metadata (one row per poll attempt), so the steps that order
them globally run on a single small partition. Order rows are only ever
joined to manifests on ``cycle_id`` or ``(cycle_id, region_id)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookflow.operators.dedup import distinct_positions


def archive_cycles(cycles: DataFrame) -> DataFrame:
    """Manifests of cycles stored as archived rows."""
    return cycles.where(F.col("stored_as") == "rows")


def landed_cycles(cycles: DataFrame) -> DataFrame:
    """Manifests of cycles stored as landed pages."""
    return cycles.where(F.col("stored_as") == "pages")


def with_apply_order(cycles: DataFrame) -> DataFrame:
    """Add ``seq``: the position in which cycles are applied to the book.

    Cycles are applied in order of ``frame_ts``, then ``cycle_id``.
    """
    w = Window.orderBy("frame_ts", "cycle_id")
    return cycles.withColumn("seq", F.row_number().over(w).cast("long"))


def cycle_regions(cycles: DataFrame) -> DataFrame:
    """One row per cycle and distinct polled region with its first list position.

    A region listed twice keeps its first position as ``region_rank``.
    """
    exploded = cycles.select("cycle_id", F.posexplode("regions").alias("pos", "region_id"))
    return exploded.groupBy("cycle_id", "region_id").agg(F.min("pos").cast("int").alias("region_rank"))


def region_counts(cycles: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Orders fetched per polled region of every given cycle, before dedup.

    Exact repeats of a row count once; a region that returned nothing gets 0;
    rows of regions outside the list are not counted.
    """
    polled = cycle_regions(cycles)
    fetched = (
        distinct_positions(snapshots)
        .groupBy("cycle_id", "region_id")
        .agg(F.count("*").alias("orders_fetched"))
    )
    return (
        polled.join(fetched, ["cycle_id", "region_id"], "left")
        .select(
            "cycle_id",
            "region_id",
            "region_rank",
            F.coalesce("orders_fetched", F.lit(0)).cast("long").alias("orders_fetched"),
        )
    )


def load_audit(cycles: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per given cycle: unique orders, ignored duplicates and configured regions."""
    rows = distinct_positions(snapshots)
    per_cycle = rows.groupBy("cycle_id").agg(
        F.count("*").alias("_rows"), F.count_distinct("order_id").alias("unique_orders")
    )
    manifests = cycles.select(
        "cycle_id",
        F.size("regions").cast("int").alias("configured_regions"),
        F.size(F.array_distinct("regions")).cast("int").alias("polled_regions"),
    )
    return manifests.join(per_cycle, "cycle_id", "left").select(
        "cycle_id",
        F.coalesce("unique_orders", F.lit(0)).cast("long").alias("unique_orders"),
        (F.coalesce("_rows", F.lit(0)) - F.coalesce("unique_orders", F.lit(0))).cast("long").alias("duplicates_ignored"),
        "configured_regions",
        "polled_regions",
    )


def cycle_timing(cycles: DataFrame) -> DataFrame:
    """Load time per manifest, spacing to the scanner's previous frame and missed attempts."""
    w = Window.partitionBy("scanner_id").orderBy("cycle_no")
    prev_id = F.lag("cycle_id").over(w)
    prev_ts = F.lag("frame_ts").over(w)
    prev_no = F.lag("cycle_no").over(w)
    started = F.unix_micros("started_at") / F.lit(1_000_000.0)
    return cycles.select(
        "cycle_id",
        "scanner_id",
        (F.col("frame_ts").cast("double") - started).alias("load_seconds"),
        prev_id.alias("prev_cycle_id"),
        (F.col("frame_ts") - prev_ts).cast("long").alias("interval_seconds"),
        (F.col("cycle_no") - prev_no - F.lit(1)).cast("int").alias("missing_attempts"),
    )


def late_manifests(cycles: DataFrame) -> DataFrame:
    """Manifests that landed after the manifest of a later cycle of the same scanner.

    For manifest m, ``overtaken_by`` counts manifests of its scanner with a greater ``frame_ts``
    and a smaller ``written_at``. Pairing them could square the rows. Instead each pair is counted
    at the highest bit in which the two places in frame order differ: above that bit both have the
    same stem, and the later one has the bit set. So one running sum per bit and stem, in order of
    ``written_at``, counts every pair once.
    """
    scanner = Window.partitionBy("scanner_id")
    ranked = cycles.select(
        "cycle_id",
        "scanner_id",
        F.unix_micros("written_at").alias("written"),
        (F.unix_micros("written_at") / F.lit(1_000_000.0) - F.col("frame_ts")).alias("delay_seconds"),
        F.dense_rank().over(scanner.orderBy("frame_ts")).alias("place"),
        F.log2(F.count("*").over(scanner)).cast("int").alias("top_bit"),
    )
    bits = ranked.withColumn("bit", F.explode(F.sequence(F.lit(0), F.col("top_bit"))))
    split = bits.withColumns({"stem": F.expr("shiftright(place, bit + 1)"), "later": F.expr("shiftright(place, bit) & 1")})
    written_before = Window.partitionBy("scanner_id", "bit", "stem").orderBy("written").rangeBetween(Window.unboundedPreceding, -1)
    counted = split.withColumn("overtakers", F.sum("later").over(written_before)).where("later = 0")
    late = counted.groupBy("cycle_id", "scanner_id").agg(F.sum("overtakers").alias("overtaken_by"), F.first("delay_seconds").alias("delay_seconds"))
    return late.where("overtaken_by > 0")
