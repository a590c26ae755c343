"""Per-market statistics of one cycle's first-seen orders.

A market is ``(type_id, region_id, station_id)``. All statistics of a cycle
come from a single conditional aggregate: one scan, partial aggregation on
the map side, one shuffle on the market keys, no join. The history frame is
that aggregate filtered to two-sided markets with a station.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookflow.functions.money import best_price, merged_moments, moment_aggs, weighted_mean, weighted_stddev, with_means, with_ticks

MARKET = ["type_id", "region_id", "station_id"]

HISTORY_COLUMNS = [
    "type_id",
    "region_id",
    "station_id",
    "datetime",
    "all_volume",
    "buy_volume",
    "sell_volume",
    "max_buy",
    "min_sell",
    "buy_stddev",
    "sell_stddev",
    "all_avg",
    "buy_avg",
    "sell_avg",
    "all_count",
    "buy_count",
    "sell_count",
]


def is_buy() -> F.Column:
    """Side flag of a stored order: NULL is a sell."""
    return F.coalesce(F.col("buy"), F.lit(False))


def market_moments(rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Weighted moments per side and pooled, grouped by ``keys``.

    ``keys`` defaults to cycle, frame time and market. The result carries the
    raw sums; :func:`history_frame` and the side reports turn them into
    statistics.
    """
    keys = keys or ["cycle_id", "frame_ts", *MARKET]
    buy = is_buy()
    v = F.col("volume")
    p = F.col("price")
    return with_ticks(rows).groupBy(*keys).agg(
        *moment_aggs("buy", v, p, buy, ticked=True),
        *moment_aggs("sell", v, p, ~buy, ticked=True),
        *moment_aggs("all", v, p, ticked=True),
        best_price(p, buy, highest=True).alias("max_buy"),
        best_price(p, ~buy, highest=False).alias("min_sell"),
    )


def _side(prefix: str) -> list[F.Column]:
    return [
        F.coalesce(F.col(f"{prefix}_w"), F.lit(0)).cast("long").alias(f"{prefix}_volume"),
        weighted_stddev(prefix, centred=True).alias(f"{prefix}_stddev"),
        weighted_mean(prefix).alias(f"{prefix}_avg"),
        F.col(f"{prefix}_n").cast("long").alias(f"{prefix}_count"),
    ]


def history_frame(moments: DataFrame, *keys: str) -> DataFrame:
    """One history row per two-sided market with a station, stamped with the frame time.

    ``keys`` are columns of ``moments`` to keep besides.
    """
    framed = moments.where(
        F.col("station_id").isNotNull() & (F.col("buy_n") > 0) & (F.col("sell_n") > 0)
    )
    stats = with_means(framed, "all", "buy", "sell").select(
        *keys,
        *MARKET,
        F.col("frame_ts").cast("long").alias("datetime"),
        *_side("all"),
        *_side("buy"),
        *_side("sell"),
        "max_buy",
        "min_sell",
    )
    return stats.select(*keys, *HISTORY_COLUMNS)


def buy_side_stats(rows: DataFrame) -> DataFrame:
    """Buy-side statistics per cycle and market with at least one buy."""
    buys = rows.where(is_buy())
    m = with_ticks(buys).groupBy("cycle_id", *MARKET).agg(
        *moment_aggs("buy", F.col("volume"), F.col("price"), ticked=True),
        best_price(F.col("price"), F.lit(True), highest=True).alias("max_buy"),
    )
    return with_means(m, "buy").select(
        "cycle_id",
        *MARKET,
        F.col("buy_w").cast("long").alias("buy_volume"),
        "max_buy",
        weighted_stddev("buy", centred=True).alias("buy_stddev"),
        weighted_mean("buy").alias("buy_avg"),
        F.col("buy_n").cast("long").alias("buy_count"),
    )


def sell_side_stats(rows: DataFrame) -> DataFrame:
    """Sell-side statistics per cycle and market with at least one sell (NULL buy is a sell)."""
    sells = rows.where(~is_buy())
    m = with_ticks(sells).groupBy("cycle_id", *MARKET).agg(
        *moment_aggs("sell", F.col("volume"), F.col("price"), ticked=True),
        best_price(F.col("price"), F.lit(True), highest=False).alias("min_sell"),
    )
    return with_means(m, "sell").select(
        "cycle_id",
        *MARKET,
        F.col("sell_w").cast("long").alias("sell_volume"),
        "min_sell",
        weighted_stddev("sell", centred=True).alias("sell_stddev"),
        weighted_mean("sell").alias("sell_avg"),
        F.col("sell_n").cast("long").alias("sell_count"),
    )


def market_totals(rows: DataFrame) -> DataFrame:
    """Both sides pooled per cycle and market: volume, weighted mean and order count."""
    return totals_of(with_ticks(rows).groupBy("cycle_id", *MARKET).agg(*moment_aggs("all", F.col("volume"), F.col("price"), ticked=True)))


def totals_of(moments: DataFrame) -> DataFrame:
    """The rows of :func:`market_totals` from the moments of each cycle and market."""
    return moments.select(
        "cycle_id",
        *MARKET,
        F.col("all_w").cast("long").alias("all_volume"),
        weighted_mean("all").alias("all_avg"),
        F.col("all_n").cast("long").alias("all_count"),
    )


def one_sided_markets(rows: DataFrame) -> DataFrame:
    """Markets of a cycle that get no history row, with the reason."""
    buy = is_buy()
    m = rows.groupBy("cycle_id", *MARKET).agg(
        F.count_if(buy).cast("long").alias("buy_count"),
        F.count_if(~buy).cast("long").alias("sell_count"),
    )
    reason = (
        F.when(F.col("station_id").isNull(), F.lit("null_station"))
        .when(F.col("sell_count") == 0, F.lit("buy_only"))
        .when(F.col("buy_count") == 0, F.lit("sell_only"))
    )
    return m.select("cycle_id", *MARKET, reason.alias("reason"), "buy_count", "sell_count").where(
        F.col("reason").isNotNull()
    )


def type_frame(rows: DataFrame) -> DataFrame:
    """Statistics per cycle and item type, pooled over all regions and stations."""
    buy = is_buy()
    v = F.col("volume")
    p = F.col("price")
    m = with_ticks(rows).groupBy("cycle_id", "type_id").agg(
        *moment_aggs("buy", v, p, buy, ticked=True),
        *moment_aggs("sell", v, p, ~buy, ticked=True),
        best_price(p, buy, highest=True).alias("max_buy"),
        best_price(p, ~buy, highest=False).alias("min_sell"),
    )
    return _type_columns(m)


def type_frame_of(moments: DataFrame) -> DataFrame:
    """The rows of :func:`type_frame` from the moments of each cycle and market."""
    merged = [*merged_moments("buy"), *merged_moments("sell"), F.max("max_buy").alias("max_buy"), F.min("min_sell").alias("min_sell")]
    return _type_columns(moments.groupBy("cycle_id", "type_id").agg(*merged))


def _type_columns(m: DataFrame) -> DataFrame:
    return m.select(
        "cycle_id",
        "type_id",
        F.coalesce(F.col("buy_w"), F.lit(0)).cast("long").alias("buy_volume"),
        F.coalesce(F.col("sell_w"), F.lit(0)).cast("long").alias("sell_volume"),
        F.col("buy_n").cast("long").alias("buy_count"),
        F.col("sell_n").cast("long").alias("sell_count"),
        "max_buy",
        "min_sell",
        weighted_mean("buy").alias("buy_avg"),
        weighted_mean("sell").alias("sell_avg"),
    )


def history_frame_float32(rows: DataFrame) -> DataFrame:
    """History frames with every price first narrowed to a 32-bit float.

    No 4-place rounding; means and deviations are returned as doubles.
    """
    keys = ["cycle_id", "frame_ts", *MARKET]
    f = F.col("price").cast("float").cast("double")
    # One row for each distinct price of a side, however many orders name it.
    prices = rows.groupBy(*keys, is_buy().alias("_buy"), f.alias("_f")).agg(F.sum(F.col("volume").cast("long")).alias("_v"), F.count("*").alias("_n"))
    # Distances from the market's lowest price keep close, high prices apart.
    based = prices.withColumn("_low", F.min("_f").over(Window.partitionBy(*keys))).withColumn("_d", F.col("_f") - F.col("_low"))

    def sums(prefix, cond):
        when = lambda x: F.when(cond, x)
        return [
            F.sum(when(F.col("_v"))).alias(f"{prefix}_w"),
            F.coalesce(F.sum(when(F.col("_n"))), F.lit(0)).alias(f"{prefix}_n"),
            F.sum(when(F.col("_v") * F.col("_d"))).alias(f"{prefix}_d1"),
            F.sum(when(F.col("_v") * F.col("_d") * F.col("_d"))).alias(f"{prefix}_d2"),
            (F.min(when(F.col("_f"))) == F.max(when(F.col("_f")))).alias(f"{prefix}_one"),
        ]

    m = based.groupBy(*keys).agg(
        *sums("buy", F.col("_buy")),
        *sums("sell", ~F.col("_buy")),
        *sums("all", F.lit(True)),
        F.max(F.when(F.col("_buy"), F.col("_f"))).alias("max_buy"),
        F.min(F.when(~F.col("_buy"), F.col("_f"))).alias("min_sell"),
        F.min("_low").alias("_low"),
    )

    def mean(prefix):
        return F.col("_low") + F.col(f"{prefix}_d1") / F.nullif(F.col(f"{prefix}_w"), F.lit(0)).cast("double")

    def stddev(prefix):
        w = F.nullif(F.col(f"{prefix}_w"), F.lit(0)).cast("double")
        shift = F.col(f"{prefix}_d1") / w
        spread = F.sqrt(F.greatest(F.col(f"{prefix}_d2") / w - shift * shift, F.lit(0.0)))
        return F.when(w.isNotNull(), F.when(F.col(f"{prefix}_one"), F.lit(0.0)).otherwise(spread))

    framed = m.where(F.col("station_id").isNotNull() & (F.col("buy_n") > 0) & (F.col("sell_n") > 0))
    return framed.select(
        *MARKET,
        F.col("frame_ts").cast("long").alias("datetime"),
        F.col("all_w").cast("long").alias("all_volume"),
        F.col("buy_w").cast("long").alias("buy_volume"),
        F.col("sell_w").cast("long").alias("sell_volume"),
        "max_buy",
        "min_sell",
        stddev("buy").alias("buy_stddev"),
        stddev("sell").alias("sell_stddev"),
        mean("all").alias("all_avg"),
        mean("buy").alias("buy_avg"),
        mean("sell").alias("sell_avg"),
        F.col("all_n").cast("long").alias("all_count"),
        F.col("buy_n").cast("long").alias("buy_count"),
        F.col("sell_n").cast("long").alias("sell_count"),
    )
