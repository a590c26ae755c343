"""History and book reports on small tables with results worked out by hand."""

import pytest
from bookflow.operators import history

BOOK = "type_id int, region_id long, station_id long, id string, volume_entered int, volume int, min_volume int, buy boolean, price double, issued_date string, duration string"


def order(order_id, buy, price, volume=1, region=1, station=5, kind=1):
    return (kind, region, station, order_id, volume, volume, 1, buy, price, "2026-01-01T00:00:00", "30")


@pytest.fixture(scope="module")
def frames(spark):
    """Market (1, 1, 5) in four frames, the third without a mean, and a larger market in the first."""
    money = "decimal(15,4)"
    rows = [(1, 5, 3600, "10", "9", "11", 4, 2), (1, 5, 3900, "12", "11", "11", 6, 3), (1, 5, 4200, None, None, "0", 0, 2), (1, 5, 7200, "11", "9", "12", 2, 2), (2, 6, 3600, "5", "4", "8", 12, 4)]
    names = "type_id int, station_id long, datetime long, all_avg string, max_buy string, min_sell string, all_volume long, all_count long"
    prices = [f"cast({c} as {money}) {c}" for c in ("all_avg", "max_buy", "min_sell")]
    return spark.createDataFrame(rows, names).selectExpr("type_id", "1L region_id", "station_id", "datetime", *prices, "all_volume", "all_count").cache()


def of_first(df, *columns):
    """Values of market (1, 1, 5) by frame."""
    return [tuple(r[c] for c in columns) for r in df.where("type_id = 1").orderBy("datetime").collect()]


def test_frame_summary_and_concentration(frames):
    first = history.frame_summary(frames).where("datetime = 3600").first()
    assert (first.markets, first.total_volume, first.total_orders, first.crossed_markets) == (2, 16, 6, 0)
    assert history.frame_summary(frames).where("datetime = 3900").first().crossed_markets == 1
    shares = history.station_concentration(frames).where("datetime = 3600").first()
    assert (shares.stations, shares.hhi) == (2, pytest.approx(0.25**2 + 0.75**2))


def test_spread_and_change(frames):
    assert of_first(history.market_spread(frames), "spread", "relative_spread", "crossed") == [(2, pytest.approx(2 / 11), False), (0, 0.0, True), (None, None, None), (3, 0.25, False)]
    assert of_first(history.price_change(frames), "prev_datetime", "avg_change", "ask_change")[:2] == [(3600, 2, 0), (3900, None, -11)]


def test_latest_and_largest_markets(frames):
    latest = history.latest_market_prices(frames).collect()
    assert {r.type_id: (r.datetime, r.all_avg) for r in latest} == {1: (7200, 11), 2: (3600, 5)}
    top = history.top_markets_by_volume(frames, k=1).where("datetime = 3600").collect()
    assert [(r["rank"], r.type_id, r.all_volume) for r in top] == [(1, 2, 12)]


def test_candles_and_rolling_mean(frames):
    candles = history.market_candles(frames).where("type_id = 1").orderBy("hour_start").collect()
    assert [(r.hour_start, r.open, r.high, r.low, r.close, r.frames) for r in candles] == [(3600, 10, 12, 10, 12, 3), (7200, 11, 11, 11, 11, 1)]
    assert of_first(history.rolling_avg_price(frames, frames=3), "window_frames", "rolling_avg") == [(1, 10.0), (2, 11.0), (2, 11.0), (2, 11.5)]
