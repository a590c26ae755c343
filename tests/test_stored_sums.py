"""Tables that spare jobs the raw archive: sums per market, and rows stored by order id."""

import os

import pytest

from bookflow.operators import stats
from bookflow.operators.replay import ArchiveReplay
from bookflow.plans import archive
from bookflow.sinks import by_order
from bookflow.sinks.market_moments import MarketMoments
from bookflow.sources import tables as src


def rows(df):
    return sorted(map(str, df.select(sorted(df.columns)).collect()))


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_reports_from_stored_sums(spark, base, tmp_path):
    """Added in two parts; the second one reads only cycles that are new."""
    replay = archive.replay_archive(spark, base)
    cycles, snapshots = src.poll_cycles(spark, base), src.order_snapshots(spark, base)
    sums = MarketMoments(spark, str(tmp_path))
    sums.add(cycles.where("cycle_no < 9"), snapshots)
    before = {f: f.stat().st_mtime_ns for f in tmp_path.rglob("*.parquet")}
    sums.add(cycles, snapshots)
    assert before and all(f.stat().st_mtime_ns == t for f, t in before.items())
    valid, orders = replay.valid_table(), replay.valid_rows().cache()
    assert rows(sums.history(valid)) == rows(stats.history_frame(stats.market_moments(orders)))
    assert rows(sums.totals(valid)) == rows(stats.market_totals(orders))
    assert rows(sums.by_type(valid)) == rows(stats.type_frame(orders))


def test_overflow_in_one_market_stays_known(spark):
    """The exact sums of one market overflow, so the item type falls back to doubles too."""
    orders = [(1, 10, 7, 1, 5, 2_000_000_000, p, True) for p in (9e10, 1e10)] * 9 + [(1, 10, 7, 2, 5, 3, 2.0, True)]
    df = spark.createDataFrame(orders, "cycle_id long, frame_ts long, type_id int, region_id long, station_id long, volume int, price double, buy boolean")
    assert rows(stats.type_frame_of(stats.market_moments(df))) == rows(stats.type_frame(df))


def test_rows_stored_by_order_id_are_not_shuffled(spark, base):
    snapshots = src.order_snapshots(spark, base)
    spark.sql("DROP TABLE IF EXISTS snapshots_by_order")
    by_order.add_snapshots(snapshots, "snapshots_by_order", buckets=4)
    stored = by_order.read_snapshots(spark, "snapshots_by_order")
    changes = lambda rows, placed: ArchiveReplay(src.poll_cycles(spark, base), rows, by_order=placed).book_changes()
    found, plain = changes(stored, True), changes(snapshots, False)
    shuffles = lambda df: df._jdf.queryExecution().explainString(df._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("simple")).count("Exchange hashpartitioning(order_id")
    assert shuffles(plain) > 0 == shuffles(found)
    assert rows(found) == rows(plain)
    spark.sql("DROP TABLE snapshots_by_order")
