"""Deviations, means and dates at the edges of their ranges, on small made-up rows."""

from decimal import Decimal, getcontext

import pytest
from pyspark.sql import functions as F

from bookflow.functions.money import moment_aggs, weighted_stddev
from bookflow.operators.history import rolling_avg_price
from bookflow.operators.stats import history_frame_float32
from bookflow.sinks.tables import spread
from bookflow.sources.landing import landed_pages

getcontext().prec = 80


def exact_deviation(rows):
    total = sum(v for v, _ in rows)
    mean = sum(v * Decimal(p) for v, p in rows) / total
    return (sum(v * (Decimal(p) - mean) ** 2 for v, p in rows) / total).sqrt()


@pytest.mark.parametrize(
    "rows",
    [
        [(2_000_000_000, "99999999999.1234")],
        [(2_000_000_000, "99999999999.1234")] * 5,
        [(2_000_000_000, "99999999999.1234"), (1_999_999_999, "99999999999.1236"), (3, "99999999998.5")],
        [(2_000_000_000, "99999999999.99"), (2_000_000_000, "0.01")],
        [(1, "0.01"), (2, "0.02"), (5, "17.3")],
    ],
)
def test_deviation_is_exact_at_any_height(spark, rows):
    df = spark.createDataFrame([(v, float(p)) for v, p in rows], "volume int, price double")
    got = df.agg(*moment_aggs("x", F.col("volume"), F.col("price"))).select(weighted_stddev("x")).first()[0]
    want = exact_deviation([(v, str(Decimal(float(p)).quantize(Decimal("0.0001")))) for v, p in rows])
    assert abs(got - want) <= Decimal("0.0001") + want * Decimal("1e-13")


def test_narrowed_frame_has_no_deviation_for_one_price(spark):
    rows = [(1, 10, 5, 7, 9, 2_000_000_000, 98765432109.87, True), (1, 10, 5, 7, 9, 3, 0.3, False), (1, 10, 5, 7, 9, 1, 0.1, False)]
    df = spark.createDataFrame(rows, "cycle_id long, frame_ts long, type_id int, region_id long, station_id long, volume int, price double, buy boolean")
    got = history_frame_float32(df).first()
    assert got.buy_stddev == 0 and got.buy_count == 1 and got.sell_count == 2
    assert got.sell_avg == pytest.approx(0.25, rel=1e-6) and got.sell_stddev == pytest.approx(0.0866025, rel=1e-5)


def test_rolling_mean_keeps_all_digits(spark):
    values = [Decimal("0.0001"), Decimal("0.0002"), Decimal("0.0002"), None]
    history = spark.createDataFrame([(1, 1, 1, i, v) for i, v in enumerate(values)], "type_id int, region_id long, station_id long, datetime long, all_avg decimal(15,4)")
    got = {r.datetime: r.rolling_avg for r in rolling_avg_price(history, 3).collect()}
    assert got[2] == pytest.approx(0.0005 / 3, rel=1e-15) and got[3] == pytest.approx(0.0002, rel=1e-15)


def test_page_fetched_again_counts_once(spark):
    pages = spark.createDataFrame([(1, 2, 1, "u", t, b) for t, b in [(5, "first"), (9, "again"), (5, "first")]], "cycle_id long, region_id long, page_no int, url string, fetched_at long, body string")
    cycles = spark.createDataFrame([(1, "pages")], "cycle_id long, stored_as string")
    assert [r.body for r in landed_pages(pages, cycles).collect()] == ["first"]


def test_large_partition_is_written_by_several_tasks(spark, tmp_path):
    name, size = "spark.sql.adaptive.advisoryPartitionSizeInBytes", spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set(name, "64k")
    try:
        rows = spark.range(0, 200_000, 1, 8).select(F.lit(1).alias("region_id"), F.col("id"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
        spread(rows, "region_id").write.partitionBy("region_id").parquet(str(tmp_path / "t"))
    finally:
        spark.conf.set(name, size)
    assert len(list((tmp_path / "t" / "region_id=1").glob("*.parquet"))) > 1
    assert spark.read.parquet(str(tmp_path / "t")).count() == 200_000
