"""Comparisons of consecutive good snapshots of a scanner, and how long orders last.

Every order row looks at its own neighbours: one window per order id and scanner gives the
row that the scanner saw before and the one it saw next. Whether those are the snapshots
just before and after is metadata. The window works on rows that the dedup already
partitioned by ``order_id``, so a comparison needs no join of order rows and no further
shuffle of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookflow.operators.stats import MARKET, is_buy


def with_neighbours(rows: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Order rows with ``before`` (the order in the previous snapshot, or NULL) and ``stays``.

    ``neighbours`` gives ``prev_cycle_id`` and ``next_cycle_id`` of every valid cycle in its
    scanner's series. ``stays`` tells whether the next snapshot still has the order.
    """
    w = Window.partitionBy("order_id", "scanner_id").orderBy("frame_ts", "cycle_id")
    return (
        rows.join(neighbours, "cycle_id")
        .withColumn("before", F.lag(F.struct("cycle_id", "volume", "price")).over(w))
        .withColumn("stays", F.lead("cycle_id").over(w).eqNullSafe(F.col("next_cycle_id")))
        .withColumn("before", F.when(F.col("before.cycle_id") == F.col("prev_cycle_id"), F.col("before")))
    )


def _per_region(orders: DataFrame, neighbours: DataFrame, polled: DataFrame, prefix: str) -> DataFrame:
    """Count and volume of orders per cycle and polled region, zero where there are none."""
    counts = orders.groupBy("cycle_id", "region_id").agg(
        F.count("*").alias("orders"), F.sum(F.col("volume").cast("long")).alias("total")
    )
    followers = neighbours.where("prev_cycle_id is not null").select("cycle_id")
    targets = polled.join(followers, "cycle_id", "left_semi").select("cycle_id", "region_id")
    return targets.join(counts, ["cycle_id", "region_id"], "left").select(
        "cycle_id",
        "region_id",
        F.coalesce("orders", F.lit(0)).cast("long").alias(f"{prefix}_orders"),
        F.coalesce("total", F.lit(0)).cast("long").alias(f"{prefix}_volume"),
    )


def new_orders(rows: DataFrame, neighbours: DataFrame, polled: DataFrame) -> DataFrame:
    """Per cycle and polled region: first-seen orders absent from the previous snapshot."""
    fresh = with_neighbours(rows, neighbours).where("prev_cycle_id is not null and before is null")
    return _per_region(fresh, neighbours, polled, "new")


def vanished_orders(rows: DataFrame, neighbours: DataFrame, polled: DataFrame) -> DataFrame:
    """Per cycle and polled region: orders of the previous snapshot gone now."""
    gone = with_neighbours(rows, neighbours).where("next_cycle_id is not null and not stays")
    return _per_region(gone.select(F.col("next_cycle_id").alias("cycle_id"), "region_id", "volume"), neighbours, polled, "gone")


def traded_volume_estimate(rows: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Traded volume per market between consecutive snapshots from shrinking survivors."""
    s = with_neighbours(rows, neighbours).where("before is not null and station_id is not null")
    fall = F.greatest(F.lit(0), F.col("before.volume").cast("long") - F.col("volume").cast("long"))
    buy = is_buy()
    return s.groupBy("cycle_id", *MARKET).agg(
        F.count("*").alias("survivors"),
        F.coalesce(F.sum(F.when(buy, fall)), F.lit(0)).cast("long").alias("buy_traded"),
        F.coalesce(F.sum(F.when(~buy, fall)), F.lit(0)).cast("long").alias("sell_traded"),
    )


def price_modifications(rows: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Orders whose stored price changed since the previous snapshot."""
    return (
        with_neighbours(rows, neighbours)
        .where(F.col("price") != F.col("before.price"))
        .select("cycle_id", "order_id", "region_id", "type_id", F.col("before.price").alias("old_price"), F.col("price").alias("new_price"))
    )


def order_survival(rows: DataFrame, polls: DataFrame, item_types: DataFrame) -> DataFrame:
    """Share of orders still open after each further snapshot of their region, per category and side.

    ``polls`` numbers the snapshots of every region (``region_id, cycle_id, seq, poll_no`` from 1).
    Region, type and side of an order are those of its first row; orders in a region's first
    snapshot are left out, as their start is unknown. An order is gone at the first snapshot of
    its region that lacks it; one that all of them hold is censored (Kaplan-Meier).
    """
    w = Window.partitionBy("order_id").orderBy("seq")
    home = F.first(F.struct("region_id", "type_id", is_buy().alias("buy"), "seq")).over(w)
    sightings = rows.select("order_id", "cycle_id", "seq", home.alias("home"))
    numbered = sightings.withColumn("region_id", F.col("home.region_id")).join(
        polls.select("region_id", "cycle_id", "poll_no"), ["region_id", "cycle_id"]
    )
    # Ages run 0, 1, 2... without a gap as long as the order is open.
    age = F.col("poll_no") - F.first("poll_no").over(w)
    orders = (
        numbered.withColumn("age", age)
        .withColumn("unbroken", F.col("age") == F.row_number().over(w) - 1)
        .groupBy("order_id")
        .agg(F.first("home").alias("home"), F.min("poll_no").alias("start"), F.count_if("unbroken").alias("gone_at"))
        .where("start > 1")
    )
    last = polls.groupBy("region_id").agg(F.max("poll_no").alias("last_poll"))
    lives = (
        orders.select("home.*", "start", "gone_at")
        .join(last, "region_id")
        .join(item_types.select("type_id", "category"), "type_id", "left")
        .select(
            "category",
            F.when(F.col("buy"), "buy").otherwise("sell").alias("side"),
            F.least("gone_at", F.col("last_poll") - F.col("start")).cast("int").alias("age"),
            (F.col("gone_at") <= F.col("last_poll") - F.col("start")).alias("gone"),
        )
        .where("age > 0")
    )
    group = ["category", "side"]
    ends = lives.groupBy(*group, "age").agg(F.count("*").alias("ended"), F.count_if("gone").alias("gone"))
    # Ages at which nothing ends are rows too.
    ages = ends.groupBy(*group).agg(F.max("age").alias("last")).select(*group, F.explode(F.sequence(F.lit(1), "last")).alias("age"))
    full = ages.withColumn("ended", F.lit(0).cast("long")).withColumn("gone", F.lit(0).cast("long")).unionByName(ends)
    table = full.groupBy(*group, "age").agg(F.sum("ended").alias("ended"), F.sum("gone").alias("gone"))
    onward = Window.partitionBy(*group).orderBy(F.desc("age"))
    so_far = Window.partitionBy(*group).orderBy("age")
    shares = table.withColumn("at_risk", F.sum("ended").over(onward)).withColumn("stay", 1 - F.col("gone") / F.col("at_risk"))
    # A group that has died out stays at zero, which has no logarithm.
    product = F.when(F.min("stay").over(so_far) > 0, F.exp(F.sum(F.log("stay")).over(so_far))).otherwise(0.0)
    return shares.select(*group, "age", "at_risk", "gone", product.alias("survival"))


def order_lifecycle(rows: DataFrame, last_cycles: DataFrame) -> DataFrame:
    """One row per order id: first and last sighting, count, and how price and volume moved.

    ``rows`` carry ``frame_ts`` and ``seq``; ``last_cycles`` lists the last
    valid cycle of each scanner. The grouping on ``order_id`` reuses the
    dedup's partitioning.
    """
    flagged = rows.join(last_cycles.select("cycle_id", F.lit(True).alias("_last")), "cycle_id", "left")
    order = F.struct("frame_ts", "seq")
    vals = F.struct("region_id", "type_id", F.coalesce("buy", F.lit(False)).alias("buy"), "price", "volume")
    g = flagged.groupBy("order_id").agg(
        F.min("frame_ts").alias("first_seen_ts"),
        F.max("frame_ts").alias("last_seen_ts"),
        F.count("*").alias("sightings"),
        F.min_by(vals, order).alias("_first"),
        F.max_by(vals, order).alias("_last_row"),
        F.max(F.coalesce("_last", F.lit(False))).alias("open_at_end"),
    )
    return g.select(
        "order_id",
        F.col("_first.region_id").alias("region_id"),
        F.col("_first.type_id").alias("type_id"),
        F.col("_first.buy").alias("buy"),
        "first_seen_ts",
        "last_seen_ts",
        "sightings",
        F.col("_first.price").alias("first_price"),
        F.col("_last_row.price").alias("last_price"),
        F.col("_first.volume").alias("first_volume"),
        F.col("_last_row.volume").alias("last_volume"),
        "open_at_end",
    )
