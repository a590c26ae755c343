"""Analytics over market history rows.

History rows are one per frame and two-sided market. Per-market series use
windows partitioned by the market keys; per-frame reports group by
``(region_id, datetime)``. A market's series grows by one row per cycle, so
no window partition holds more than that market's history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookflow.operators.stats import MARKET

FRAME = ["region_id", "datetime"]


def _market_window() -> Window:
    return Window.partitionBy(*MARKET).orderBy("datetime")


def frame_summary(history: DataFrame) -> DataFrame:
    """Per frame: two-sided markets, pooled volume and orders, crossed markets."""
    crossed = F.col("max_buy").isNotNull() & F.col("min_sell").isNotNull() & (F.col("max_buy") >= F.col("min_sell"))
    return history.groupBy(*FRAME).agg(
        F.count("*").alias("markets"),
        F.sum("all_volume").cast("long").alias("total_volume"),
        F.sum("all_count").cast("long").alias("total_orders"),
        F.count_if(crossed).cast("long").alias("crossed_markets"),
    )


def market_spread(history: DataFrame) -> DataFrame:
    """Bid-ask spread per history row, absolute and relative to the ask."""
    spread = (F.col("min_sell") - F.col("max_buy")).cast("decimal(16,4)")
    rel = F.when(F.col("min_sell") != 0, spread.cast("double") / F.col("min_sell").cast("double"))
    return history.select(
        *MARKET,
        "datetime",
        spread.alias("spread"),
        rel.alias("relative_spread"),
        (F.col("max_buy") >= F.col("min_sell")).alias("crossed"),
    )


def latest_market_prices(history: DataFrame) -> DataFrame:
    """The most recent history row of every market (partial aggregation, no window)."""
    cols = [c for c in history.columns if c not in MARKET]
    latest = history.groupBy(*MARKET).agg(F.max_by(F.struct(*cols), F.col("datetime")).alias("_r"))
    return latest.select(*MARKET, *[F.col(f"_r.{c}").alias(c) for c in cols]).select(*history.columns)


def top_markets_by_volume(history: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` markets with the largest pooled volume in every frame."""
    w = Window.partitionBy(*FRAME).orderBy(F.desc("all_volume"), "type_id", "station_id")
    ranked = history.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(*FRAME, F.col("rank").cast("int"), "type_id", "station_id", "all_volume", "all_count", "all_avg")


def price_change(history: DataFrame) -> DataFrame:
    """Change of the pooled mean and best prices from a market's previous frame."""
    w = _market_window()
    prev_avg = F.lag("all_avg").over(w)
    with_prev = history.select(
        *MARKET,
        "datetime",
        F.lag("datetime").over(w).alias("prev_datetime"),
        (F.col("all_avg") - prev_avg).cast("decimal(16,4)").alias("avg_change"),
        (F.col("max_buy") - F.lag("max_buy").over(w)).cast("decimal(16,4)").alias("bid_change"),
        (F.col("min_sell") - F.lag("min_sell").over(w)).cast("decimal(16,4)").alias("ask_change"),
        prev_avg.alias("_prev_avg"),
    )
    pct = F.when(F.col("_prev_avg") != 0, F.col("avg_change").cast("double") / F.col("_prev_avg").cast("double"))
    return with_prev.where(F.col("prev_datetime").isNotNull()).select(
        *MARKET, "datetime", "prev_datetime", "avg_change", "bid_change", "ask_change", pct.alias("pct_change")
    )


def market_candles(history: DataFrame) -> DataFrame:
    """Hourly open, high, low and close of each market's pooled mean price."""
    hour = (F.col("datetime") - F.pmod(F.col("datetime"), F.lit(3600))).alias("hour_start")
    order = F.when(F.col("all_avg").isNotNull(), F.col("datetime"))
    return history.groupBy(*MARKET, hour).agg(
        F.min_by("all_avg", order).alias("open"),
        F.max("all_avg").alias("high"),
        F.min("all_avg").alias("low"),
        F.max_by("all_avg", order).alias("close"),
        F.count("*").alias("frames"),
        F.avg(F.col("all_volume").cast("double")).alias("mean_volume"),
    ).select(*MARKET, F.col("hour_start").cast("long"), "open", "high", "low", "close", "frames", "mean_volume")


def _mean(name: str, window) -> F.Column:
    """The mean of a decimal column over a window: its exact sum and its count, divided as doubles."""
    return F.sum(name).over(window).cast("double") / F.nullif(F.count(name).over(window), F.lit(0)).cast("double")


def rolling_avg_price(history: DataFrame, frames: int = 6) -> DataFrame:
    """Moving average of the pooled mean over a market's last ``frames`` frames."""
    w = _market_window().rowsBetween(-(frames - 1), 0)
    return history.select(
        *MARKET,
        "datetime",
        F.count("all_avg").over(w).cast("int").alias("window_frames"),
        _mean("all_avg", w).alias("rolling_avg"),
    )


def price_spikes(history: DataFrame, frames: int = 6, threshold: float = 3.0) -> DataFrame:
    """History rows whose pooled mean lies more than ``threshold`` deviations from the trailing frames."""
    w = _market_window().rowsBetween(-frames, -1)
    x = F.col("all_avg").cast("double")
    scored = history.select(
        *MARKET,
        "datetime",
        "all_avg",
        F.count("all_avg").over(w).alias("_n"),
        _mean("all_avg", w).alias("trailing_mean"),
        F.stddev_pop(x).over(w).alias("trailing_stddev"),
    )
    z = (F.col("all_avg").cast("double") - F.col("trailing_mean")) / F.col("trailing_stddev")
    return scored.where(
        F.col("all_avg").isNotNull()
        & (F.col("_n") == frames)
        & (F.col("trailing_stddev") > 0)
        & (F.abs(F.col("all_avg").cast("double") - F.col("trailing_mean")) > F.lit(threshold) * F.col("trailing_stddev"))
    ).select(*MARKET, "datetime", "all_avg", "trailing_mean", "trailing_stddev", z.alias("z"))


def station_concentration(history: DataFrame) -> DataFrame:
    """Per frame: Herfindahl index of station volume and the top station's share."""
    per_station = history.groupBy(*FRAME, "station_id").agg(F.sum("all_volume").alias("sv"))
    w = Window.partitionBy(*FRAME)
    total = F.sum("sv").over(w)
    shares = per_station.withColumn("total", total).where(F.col("total") > 0)
    share = F.col("sv").cast("double") / F.col("total").cast("double")
    return shares.groupBy(*FRAME).agg(
        F.count("*").alias("stations"),
        F.sum(share * share).alias("hhi"),
        F.max_by("station_id", F.struct("sv", -F.col("station_id"))).alias("top_station_id"),
        F.max(share).alias("top_share"),
    )


def cross_region_arbitrage(latest: DataFrame) -> DataFrame:
    """Per item type, the best ask in one region below the best bid of another.

    No pairs are formed beyond a bounded set: per type and region only the
    best ask (and best bid) row is kept, then per type only the two best
    regions on each side. The best cross-region pair always lies among those
    2 x 2 candidates: if the best ask and best bid sit in the same region, the
    runner-up region on one side gives the best gap, and among equal values
    the smaller region wins, which the ranking already orders.
    """
    asks = latest.where(F.col("min_sell").isNotNull()).select("type_id", "region_id", "station_id", F.col("min_sell").alias("v"))
    bids = latest.where(F.col("max_buy").isNotNull()).select("type_id", "region_id", "station_id", F.col("max_buy").alias("v"))

    def top_regions(df, best_high: bool):
        region_w = Window.partitionBy("type_id", "region_id").orderBy(F.desc("v") if best_high else F.asc("v"), "station_id")
        per_region = df.withColumn("_r", F.row_number().over(region_w)).where(F.col("_r") == 1).drop("_r")
        type_w = Window.partitionBy("type_id").orderBy(F.desc("v") if best_high else F.asc("v"), "region_id")
        return per_region.withColumn("_k", F.row_number().over(type_w)).where(F.col("_k") <= 2).drop("_k")

    a = top_regions(asks, best_high=False).select(
        "type_id", F.col("region_id").alias("ask_region_id"), F.col("station_id").alias("ask_station_id"), F.col("v").alias("min_sell")
    )
    b = top_regions(bids, best_high=True).select(
        "type_id", F.col("region_id").alias("bid_region_id"), F.col("station_id").alias("bid_station_id"), F.col("v").alias("max_buy")
    )
    pairs = a.join(b, "type_id").where(
        (F.col("ask_region_id") != F.col("bid_region_id")) & (F.col("max_buy") > F.col("min_sell"))
    )
    pairs = pairs.withColumn("gap", (F.col("max_buy") - F.col("min_sell")).cast("decimal(16,4)"))
    w = Window.partitionBy("type_id").orderBy(
        F.desc("gap"), "ask_region_id", "ask_station_id", "bid_region_id", "bid_station_id"
    )
    return pairs.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).select(
        "type_id", "ask_region_id", "ask_station_id", "min_sell", "bid_region_id", "bid_station_id", "max_buy", "gap"
    )


def price_index(history: DataFrame, item_types: DataFrame) -> DataFrame:
    """Chained price index per region and item category, 100 in the group's first frame.

    Each frame's link is the geometric mean, over markets with a best ask in this frame and the
    group's frame before it, of how that ask changed. Every market looks back at its own last
    row; the partial sums per frame keep those whose last row was in the group's last frame.
    """
    market = Window.partitionBy("region_id", "type_id", "station_id").orderBy("datetime")
    last = F.lag(F.struct("datetime", "min_sell")).over(market)
    rows = history.withColumn("last", last).join(item_types.select("type_id", "category"), "type_id", "left")
    usable = (F.col("min_sell") > 0) & (F.col("last.min_sell") > 0)
    change = F.when(usable, F.log(F.col("min_sell").cast("double") / F.col("last.min_sell").cast("double")))
    group = ["region_id", "category"]
    sums = rows.groupBy(*group, "datetime", F.col("last.datetime").alias("since")).agg(
        F.sum(change).alias("total"), F.count(change).alias("markets")
    )
    frames = Window.partitionBy(*group).orderBy("datetime")
    before = F.max("datetime").over(frames.rangeBetween(Window.unboundedPreceding, -1))
    linked = (
        sums.withColumn("linked", F.coalesce(F.col("since") == before, F.lit(False)))
        .groupBy(*group, "datetime")
        .agg(
            F.coalesce(F.sum(F.when(F.col("linked"), F.col("total"))), F.lit(0.0)).alias("total"),
            F.coalesce(F.sum(F.when(F.col("linked"), F.col("markets"))), F.lit(0)).alias("markets"),
        )
    )
    level = F.sum(F.col("total") / F.greatest("markets", F.lit(1))).over(frames)
    return linked.select(*group, "datetime", "markets", (100 * F.exp(level)).alias("price_index"))
