"""The distributed replay equals a row-by-row sequential replay."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

import bruteforce as bf
from bookflow.operators import dedup
from bookflow.operators.replay import ArchiveReplay
from bookflow.sources import tables as src


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_replay_matches_sequential(spark, data_dir, scale):
    base = os.path.join(data_dir, scale)
    cycles = pd.read_parquet(f"{base}/poll_cycles.parquet")
    snap = pd.read_parquet(f"{base}/order_snapshots.parquet")
    validity, book, changes, sizes = bf.replay(cycles, snap)
    r = ArchiveReplay(src.poll_cycles(spark, base), src.order_snapshots(spark, base))
    assert {k: v[1] for k, v in r.validity().items()} == validity
    mine = r.book().toPandas()
    assert set(mine["id"]) == set(book.get("id", []))
    if len(book):
        m = mine.merge(book, on="id", suffixes=("_s", "_p"))
        for c in ["type_id", "region_id", "station_id", "volume", "price", "buy"]:
            assert (m[c + "_s"].astype("float64").fillna(-1) == m[c + "_p"].astype("float64").fillna(-1)).all(), c
    ch = r.book_changes().toPandas()
    assert set(zip(ch.cycle_id, ch.id, ch.change)) == set(changes)
    sz = r.book_size_series().toPandas()
    assert set(zip(sz.cycle_id, sz.region_id, sz.orders)) == set(sizes)
    frames = sorted(cycles[cycles.stored_as == "rows"].frame_ts)
    as_of = frames[len(frames) // 3]
    _, early, _, _ = bf.replay(cycles, snap, as_of=as_of)
    assert set(r.book(as_of).toPandas()["id"]) == set(early.get("id", []))


def test_replay_odd_rows(spark, data_dir):
    base = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd") if not os.path.isdir(os.path.join(data_dir, "odd")) else os.path.join(data_dir, "odd")
    if not os.path.isdir(base):
        pytest.skip("no odd tables")
    cycles = pd.read_parquet(f"{base}/poll_cycles.parquet")
    snap = pd.read_parquet(f"{base}/order_snapshots.parquet")
    validity, book, _, _ = bf.replay(cycles, snap)
    r = ArchiveReplay(src.poll_cycles(spark, base), src.order_snapshots(spark, base))
    assert {k: v[1] for k, v in r.validity().items()} == validity
    assert set(r.book().toPandas()["id"]) == set(book.get("id", []))


def test_key_clash_sequence(spark):
    """A clash leaves the book unchanged, which decides the next cycle's clash."""
    cycles = spark.createDataFrame(
        [
            (1, 1, 0, 100, [10, 20], "rows"),
            (2, 1, 1, 200, [10], "rows"),  # delivers x under 10 while the book holds it under 20: clash
            (3, 1, 2, 300, [20], "rows"),  # valid: clears 20, delivers y
            (4, 1, 3, 400, [10], "rows"),  # x was cleared by cycle 3: no clash
        ],
        "cycle_id long, scanner_id long, cycle_no int, frame_ts long, regions array<long>, stored_as string",
    ).selectExpr("*", "timestamp'2026-01-01' as started_at", "timestamp'2026-01-01' as written_at")
    rows = [
        (1, 20, 1, 0, 0, "x"),
        (2, 10, 0, 0, 0, "x"),
        (3, 20, 0, 0, 0, "y"),
        (4, 10, 0, 0, 0, "x"),
    ]
    snap = spark.createDataFrame(
        [(c, r, k, p, i, o, 5, 60000000, 3, 3, 1, True, 2.5, "2026-01-01T00:00:00", "30") for c, r, k, p, i, o in rows],
        "cycle_id long, region_id long, region_rank int, page_no int, item_pos int, order_id string, type_id int, "
        "station_id long, volume_entered int, volume int, min_volume int, buy boolean, price double, "
        "issued_date string, duration string",
    )
    r = ArchiveReplay(cycles, snap)
    assert r.validity() == {1: (True, None), 2: (False, "key_clash"), 3: (True, None), 4: (True, None)}
    clash = r.id_conflicts().collect()
    assert [(c.cycle_id, c.order_id, c.region_id, c.held_region_id) for c in clash] == [(2, "x", 10, 20)]
    assert sorted((b.id, b.region_id) for b in r.book().collect()) == [("x", 10), ("y", 20)]


def test_more_orders_make_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(dedup, "ROWS_PER_TASK", 100)
    rows = spark.range(5_000).select(F.col("id").cast("string").alias("order_id"))
    sizes = dedup.by_order_id(rows).groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) > 40 and max(r["count"] for r in sizes) < 200


def test_ids_that_may_clash_are_dealt_by_count(spark, monkeypatch):
    """However narrow their rows are, more of them make more tasks, not larger ones."""
    monkeypatch.setattr(dedup, "ROWS_PER_TASK", 100)
    cycles = spark.sql("select id cycle_id, 1L scanner_id, id frame_ts, array(id) regions, 'rows' stored_as from range(1, 3)")
    snapshots = spark.sql(
        "select c.id cycle_id, c.id region_id, 0 region_rank, 0 page_no, int(o.id) item_pos, string(o.id) order_id, 1 type_id, 1L station_id,"
        " 1 volume_entered, 1 volume, 1 min_volume, true buy, 1D price, 'x' issued_date, '1' duration from range(1, 3) c, range(2000) o"
    )
    _, ids = ArchiveReplay(cycles, snapshots)._prepare()
    sizes = [r["count"] for r in ids.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 4000 and max(sizes) < 250
