"""Market statistics on small hand-computed feeds."""

from decimal import Decimal

import pytest

from bookflow.operators import stats
from bookflow.operators.dedup import first_seen

SCHEMA = (
    "cycle_id long, frame_ts long, region_id long, region_rank int, page_no int, item_pos int, order_id string, "
    "type_id int, station_id long, volume_entered int, volume int, min_volume int, buy boolean, price double, "
    "issued_date string, duration string"
)

# Two regions polled in the order [1, 2]; rows in arrival order.
GOLDEN = [
    (1, 0, "101", 34, 600, True, 10, 4.00),
    (1, 0, "102", 34, 600, True, 30, 8.00),
    (1, 0, "103", 34, 600, False, 20, 10.00),
    (1, 1, "102", 34, 600, True, 99, 9.00),
    (1, 1, "104", 34, 600, False, 20, 14.00),
    (1, 1, "105", 35, 600, True, 5, 100.00),
    (1, 1, "106", 36, None, True, 1, 1.00),
    (1, 1, "107", 36, None, False, 1, 2.00),
    (2, 0, "101", 34, 700, True, 7, 6.00),
    (2, 0, "201", 34, 700, True, 3, 5.25),
    (2, 0, "202", 34, 700, False, 1, 6.50),
    (2, 0, "203", 37, 700, False, 2, 50.00),
]


def _rows(spark, rows):
    out = []
    for pos, (region, page, oid, typ, station, buy, volume, price) in enumerate(rows):
        out.append((1, 1471392000, region, region - 1, page, pos, oid, typ, station, volume, volume, 1, buy, price, "2016-08-17T00:00:00", "90"))
    return spark.createDataFrame(out, SCHEMA)


def _frame(spark, rows):
    fs = first_seen(_rows(spark, rows).drop("frame_ts")).withColumn("frame_ts", __import__("pyspark.sql.functions", fromlist=["lit"]).lit(1471392000))
    return {(r.type_id, r.region_id, r.station_id): r for r in stats.history_frame(stats.market_moments(fs)).collect()}


def test_golden_feed(spark):
    frame = _frame(spark, GOLDEN)
    assert set(frame) == {(34, 1, 600), (34, 2, 700)}
    a = frame[(34, 1, 600)]
    assert (a.all_volume, a.buy_volume, a.sell_volume) == (80, 40, 40)
    assert (a.max_buy, a.min_sell) == (Decimal("8.0000"), Decimal("10.0000"))
    assert (a.buy_stddev, a.sell_stddev) == (Decimal("1.7321"), Decimal("2.0000"))
    assert (a.all_avg, a.buy_avg, a.sell_avg) == (Decimal("9.5000"), Decimal("7.0000"), Decimal("12.0000"))
    assert (a.all_count, a.buy_count, a.sell_count) == (4, 2, 2)
    b = frame[(34, 2, 700)]
    assert (b.all_volume, b.buy_volume, b.sell_volume) == (4, 3, 1)
    assert (b.buy_stddev, b.sell_stddev) == (Decimal("0.0000"), Decimal("0.0000"))
    assert (b.all_avg, b.buy_avg, b.sell_avg) == (Decimal("5.5625"), Decimal("5.2500"), Decimal("6.5000"))
    assert b.datetime == 1471392000


def _market(spark, orders):
    rows = [(1, 0, str(900 + i), 1, 60000000, buy, v, p) for i, (buy, v, p) in enumerate(orders)]
    return _frame(spark, rows)[(1, 1, 60000000)]


def test_zero_volume_side(spark):
    r = _market(spark, [(True, 0, 5.0), (False, 2, 6.0)])
    assert r.max_buy == Decimal("5.0000")
    assert r.buy_avg is None and r.buy_stddev is None
    assert r.all_avg == Decimal("6.0000")


def test_overflowing_price(spark):
    r = _market(spark, [(True, 1, 1.0), (False, 1, 2e11)])
    assert r.min_sell is None and r.sell_avg is None and r.all_avg is None


def test_large_volumes(spark):
    r = _market(spark, [(True, 2_000_000_000, 1.0), (True, 2_000_000_000, 3.0), (False, 1, 4.0)])
    assert r.buy_volume == 4_000_000_000
    assert r.buy_avg == Decimal("2.0000")
    assert r.buy_stddev == Decimal("1.0000")


def test_deviation_past_38_digits(spark):
    r = _market(spark, [(True, 2_000_000_000, 1.0), (True, 1, 9e10), (False, 1, 2.0)])
    assert r.buy_avg == Decimal("46.0000")
    assert abs(float(r.buy_stddev) - 2012461.18) < 0.01


def test_half_up_mean(spark):
    # (1 * 1.0001 + 1 * 1.0002) / 2 = 1.00015 -> 1.0002
    r = _market(spark, [(True, 1, 1.0001), (True, 1, 1.0002), (False, 1, 3.0)])
    assert r.buy_avg == Decimal("1.0002")


@pytest.mark.parametrize("n", [1, 3])
def test_single_price_side_has_zero_deviation(spark, n):
    r = _market(spark, [(True, 7, 12.34)] * n + [(False, 1, 13.0)])
    assert r.buy_stddev == Decimal("0.0000")
