"""Order versions, survival, haul plans and the price index equal plain step-by-step versions."""

import math
import os
from collections import defaultdict

import pandas as pd
import pytest

import bruteforce as bf
from bookflow.operators.history import price_index
from bookflow.plans import archive

ITEMS = "type_id int, category string, unit_volume double"
BOOK = "type_id int, region_id long, buy boolean, price double, volume int"


def tables(data_dir):
    base = os.path.join(data_dir, "sf0.001")
    return base, pd.read_parquet(f"{base}/poll_cycles.parquet"), pd.read_parquet(f"{base}/order_snapshots.parquet")


def test_versions_give_the_book_of_every_moment(spark, data_dir):
    base, cycles, snap = tables(data_dir)
    versions = archive.order_book_versions(spark, base).toPandas()
    validity = bf.replay(cycles, snap)[0]
    moments = sorted({c.frame_ts for c in cycles.itertuples() if validity.get(c.cycle_id, "landed") is None})
    for moment in moments:
        book = bf.replay(cycles, snap, as_of=moment)[1]
        shown = versions[(versions.valid_from <= moment) & ~(versions.valid_to <= moment)]
        columns = ["id", "region_id", "type_id", "volume", "price", "buy"]
        assert sorted(shown[columns].itertuples(index=False, name=None)) == sorted(book[columns].itertuples(index=False, name=None))
    values = [c for c in versions.columns if c not in ("valid_from", "valid_to")]
    ordered = versions.sort_values(["id", "valid_from"]).astype(object).where(lambda d: d.notna(), None)
    rows = ordered.to_dict("records")
    for a, b in zip(rows, rows[1:]):
        if a["id"] == b["id"]:
            assert a["valid_to"] <= b["valid_from"]
            assert a["valid_to"] < b["valid_from"] or any(a[c] != b[c] for c in values)


def test_survival(spark, data_dir):
    base, cycles, snap = tables(data_dir)
    categories = pd.read_parquet(f"{base}/item_types.parquet").set_index("type_id").category.to_dict()
    validity = bf.replay(cycles, snap)[0]
    series = [c for c in cycles.sort_values(["frame_ts", "cycle_id"]).itertuples() if validity.get(c.cycle_id, "landed") is None]
    rows = {k: g for k, g in bf.first_seen(snap).groupby("cycle_id")}
    held = {c.cycle_id: set(rows[c.cycle_id].order_id) if c.cycle_id in rows else set() for c in series}
    seen, risk, gone = set(), defaultdict(int), defaultdict(int)
    for at, cycle in enumerate(series):
        for row in rows[cycle.cycle_id].itertuples() if cycle.cycle_id in rows else ():
            if row.order_id in seen:
                continue
            seen.add(row.order_id)
            if not any(row.region_id in c.regions for c in series[:at]):
                continue
            group = (categories.get(row.type_id), "buy" if row.buy is True else "sell")
            for age, later in enumerate([c for c in series[at + 1 :] if row.region_id in c.regions], 1):
                risk[*group, age] += 1
                if row.order_id not in held[later.cycle_id]:
                    gone[*group, age] += 1
                    break
    found = archive.order_survival(spark, base).collect()
    assert {(r.category, r.side, r.age): (r.at_risk, r.gone) for r in found} == {k: (n, gone[k]) for k, n in risk.items()}
    for r in found:
        expected = math.prod(1 - gone[r.category, r.side, a] / risk[r.category, r.side, a] for a in range(1, r.age + 1))
        assert r.survival == pytest.approx(expected, abs=1e-9)


def test_price_index_chains_shared_markets(spark):
    rows = [
        (1, 7, 1, 100, 10.0), (2, 7, 1, 100, 4.0), (1, 7, 1, 200, 20.0), (2, 7, 1, 200, 2.0), (2, 7, 2, 200, 5.0),
        (1, 7, 1, 300, 40.0), (2, 7, 1, 300, None), (2, 7, 1, 400, 8.0), (2, 7, 2, 400, 50.0), (9, 7, 1, 400, 3.0),
    ]
    history = spark.createDataFrame(rows, "type_id int, region_id long, station_id long, datetime long, min_sell double").selectExpr(
        "type_id", "region_id", "station_id", "datetime", "cast(min_sell as decimal(15,4)) min_sell"
    )
    found = price_index(history, spark.createDataFrame([(1, "ore", 0.5), (2, "ore", 1.0)], ITEMS)).collect()
    assert {(r.category, r.datetime): (r.markets, round(r.price_index, 6)) for r in found} == {
        ("ore", 100): (0, 100.0), ("ore", 200): (2, 100.0), ("ore", 300): (1, 200.0), ("ore", 400): (0, 200.0), (None, 400): (0, 100.0),
    }
