"""Data-quality reports over the archived rows and checks against the catalogues."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookflow.functions.money import MONEY_TYPE
from bookflow.operators.stats import market_totals

# Prices at or below the first or at or above the second are not plausible.
ABSURD_LOW = 0.01
ABSURD_HIGH = 10_000_000_000.0


def _known(df: DataFrame, key: str, alias: str) -> DataFrame:
    return df.select(F.col(key).alias(alias)).distinct().withColumn(f"{alias}_known", F.lit(True))


def archive_quality_report(snapshots: DataFrame, item_types: DataFrame, stations: DataFrame) -> DataFrame:
    """Per archived cycle: repeats, duplicates, missing values, zero volumes, absurd prices, unknown ids.

    A row and its exact repeats share their place in the cycle, so repeats are counted from
    the places alone; everything else is a plain sum per cycle.
    """
    place = ["cycle_id", "region_rank", "page_no", "item_pos"]
    places = snapshots.groupBy(*place).agg(F.lit(1).alias("_one")).groupBy("cycle_id").agg(F.count("*").alias("_places"))
    types = _known(item_types, "type_id", "_t")
    known_st = _known(stations, "station_id", "_s")
    rows = snapshots.join(types, F.col("type_id") == F.col("_t"), "left").join(known_st, F.col("station_id") == F.col("_s"), "left")
    counted = {
        "null_station": F.col("station_id").isNull(),
        "null_buy": F.col("buy").isNull(),
        "null_price": F.col("price").isNull(),
        "null_volume": F.col("volume").isNull(),
        "zero_volume": F.col("volume") == 0,
        "absurd_price": (F.col("price") <= ABSURD_LOW) | (F.col("price") >= ABSURD_HIGH),
        "unknown_type": F.col("type_id").isNotNull() & F.col("_t_known").isNull(),
        "unknown_station": F.col("station_id").isNotNull() & F.col("_s_known").isNull(),
    }
    sums = rows.groupBy("cycle_id").agg(F.count("*").alias("rows"), *(F.count_if(c).alias(name) for name, c in counted.items()))
    return sums.join(places, "cycle_id").select("cycle_id", "rows", (F.col("rows") - F.col("_places")).alias("repeated_rows"), *counted)


def unknown_references(snapshots: DataFrame, item_types: DataFrame, stations: DataFrame) -> DataFrame:
    """Type and station ids used by archived orders that the catalogues do not know."""
    types = item_types.select("type_id").distinct()
    st = stations.select("station_id").distinct()

    def report(kind: str, key: str, known: DataFrame) -> DataFrame:
        used = snapshots.where(F.col(key).isNotNull()).join(known, key, "left_anti")
        return used.groupBy(F.col(key).cast("long").alias("id")).agg(
            F.count("*").alias("rows"),
            F.count_distinct("cycle_id").alias("cycles"),
            F.count_distinct("order_id").alias("distinct_orders"),
        ).select(F.lit(kind).alias("kind"), "id", "rows", "cycles", "distinct_orders")

    return report("type", "type_id", types).unionByName(report("station", "station_id", st))


def category_volume(rows: DataFrame, item_types: DataFrame) -> DataFrame:
    """Orders and volume per side for every valid cycle and item category."""
    cats = item_types.select("type_id", "category")
    buy = F.coalesce(F.col("buy"), F.lit(False))
    joined = rows.join(cats, "type_id", "left")
    return joined.groupBy("cycle_id", "category").agg(
        F.count_if(buy).cast("long").alias("buy_orders"),
        F.count_if(~buy).cast("long").alias("sell_orders"),
        F.coalesce(F.sum(F.when(buy, F.col("volume").cast("long"))), F.lit(0)).cast("long").alias("buy_volume"),
        F.coalesce(F.sum(F.when(~buy, F.col("volume").cast("long"))), F.lit(0)).cast("long").alias("sell_volume"),
    )


def price_outliers(rows: DataFrame, factor: int = 10) -> DataFrame:
    """First-seen orders priced at least ``factor`` times away from their market's pooled mean.

    The market mean is the exact weighted mean of the same cycle (a NULL
    station being its own market), joined back on the market key.
    """
    totals = market_totals(rows).select(
        F.col("cycle_id").alias("_c"),
        F.col("type_id").alias("_t"),
        F.col("region_id").alias("_r"),
        F.col("station_id").alias("_s"),
        "all_avg",
    )
    on = (
        (F.col("cycle_id") == F.col("_c"))
        & (F.col("type_id") == F.col("_t"))
        & (F.col("region_id") == F.col("_r"))
        & F.col("station_id").eqNullSafe(F.col("_s"))
    )
    a = F.col("all_avg")
    p = F.col("price")
    f = F.lit(factor)
    exact_p = p.try_cast("decimal(38,10)")
    hit = p.isNotNull() & a.isNotNull() & (a > 0) & ((exact_p >= a * f) | (exact_p * f <= a))
    return rows.join(totals, on).where(hit).select(
        "cycle_id",
        "order_id",
        "type_id",
        "region_id",
        "station_id",
        "buy",
        "price",
        F.col("all_avg").cast(MONEY_TYPE).alias("all_avg"),
        (p / a.cast("double")).alias("ratio"),
    )
