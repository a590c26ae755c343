"""Approximate counts and quantiles with bounded error.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) with a 1%
relative standard deviation, so a 5% error bound is five standard
deviations. Quantiles use Greenwald-Khanna (``percentile_approx``) with an
accuracy of 10,000, a rank error of at most n/10,000, inside the 1% band and
exact below 10,000 rows. Both are mergeable sketches: partial aggregation
keeps one small sketch per group and partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_distinct_orders(snapshots: DataFrame) -> DataFrame:
    """Estimated distinct order ids ever seen per region."""
    return snapshots.groupBy("region_id").agg(
        F.approx_count_distinct("order_id", rsd=RSD).cast("long").alias("est_orders")
    )


def approx_markets_per_cycle(snapshots: DataFrame) -> DataFrame:
    """Estimated distinct markets per archived cycle; a NULL is one value per column."""
    market = F.struct("type_id", "region_id", "station_id")
    return snapshots.groupBy("cycle_id").agg(
        F.approx_count_distinct(market, rsd=RSD).cast("long").alias("est_markets")
    )


def approx_price_quantiles(rows: DataFrame) -> DataFrame:
    """Median and 90th percentile price per type and side, with exact row counts."""
    side = F.when(F.col("buy"), F.lit("buy")).otherwise(F.lit("sell"))
    q = F.percentile_approx("price", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        rows.where(F.col("price").isNotNull())
        .groupBy("type_id", side.alias("side"))
        .agg(F.count("*").alias("n"), q.alias("_q"))
        .select("type_id", "side", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def approx_heavy_types(snapshots: DataFrame, share: float = 0.01) -> DataFrame:
    """Item types carrying at least ``share`` of all archived rows.

    Counting per type is a small partial aggregation (one counter per type
    and partition), so the counts are exact, well inside the allowed error.
    """
    # Rows with a NULL type are counted into the total but are not a type.
    per_type = snapshots.groupBy("type_id").agg(F.count("*").alias("est_rows"))
    # At most one row per distinct type id: the total is a window over a
    # catalogue-sized result.
    total = F.sum("est_rows").over(Window.partitionBy())
    return (
        per_type.withColumn("_n", total)
        .where(F.col("type_id").isNotNull() & (F.col("est_rows") >= F.lit(share) * F.col("_n")))
        .select("type_id", F.col("est_rows").cast("long"), (F.col("est_rows") / F.col("_n")).alias("share"))
    )
