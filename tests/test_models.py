"""Fill probabilities beat the label rate, and forecasts beat the last price."""

import math
import os
import random

import bruteforce as bf
import pandas as pd
import pytest

from bookflow.operators.cycles import late_manifests
from bookflow.plans import archive, models

SCALES = ["sf0.001", "sf0.01"]


def fill_labels(cycles, snap):
    """The label of every example by looking into the next snapshot, and whether it trains."""
    validity = bf.replay(cycles, snap)[0]
    series = [c for c in cycles.sort_values(["frame_ts", "cycle_id"]).itertuples() if validity.get(c.cycle_id, "landed") is None]
    rows = {k: list(zip(g.order_id, g.region_id)) for k, g in bf.first_seen(snap).groupby("cycle_id")}
    labels = {}
    for scanner in {c.scanner_id for c in series}:
        own = [c for c in series if c.scanner_id == scanner]
        for at, (cycle, after) in enumerate(zip(own, own[1:])):
            held = {order for order, _ in rows.get(after.cycle_id, ())}
            for order, region in rows.get(cycle.cycle_id, ()):
                if region in after.regions:
                    labels[cycle.cycle_id, order] = (at < int(0.75 * (len(own) - 1)), order not in held)
    return labels


@pytest.mark.parametrize("scale", SCALES)
def test_fill_probability_beats_the_label_rate(spark, data_dir, scale):
    base = os.path.join(data_dir, scale)
    labels = fill_labels(pd.read_parquet(f"{base}/poll_cycles.parquet"), pd.read_parquet(f"{base}/order_snapshots.parquet"))
    rate = sum(gone for train, gone in labels.values() if train) / sum(train for train, _ in labels.values())
    found = {(r.cycle_id, r.order_id): r.probability for r in models.fill_probability_model(spark, base).toLocalIterator()}
    assert found.keys() == {k for k, (train, _) in labels.items() if not train}
    loss = lambda p, gone: -math.log(p if gone else 1 - p)
    assert sum(loss(p, labels[k][1]) for k, p in found.items()) < sum(loss(rate, labels[k][1]) for k in found)


@pytest.mark.parametrize("scale", SCALES)
def test_forecast_beats_the_last_price(spark, data_dir, scale):
    base = os.path.join(data_dir, scale)
    history = archive.history_rows(spark, base).where("all_avg is not null").toPandas().astype({"all_avg": float})
    found = {(r.type_id, r.region_id, r.station_id): r for r in models.price_forecast(spark, base).collect()}
    errors = []
    for market, rows in history.sort_values("datetime").groupby(["type_id", "region_id", "station_id"]):
        if len(rows) < 8:
            assert market not in found
            continue
        last, target = rows.all_avg.iloc[-2:]
        forecast = found.pop(market)
        assert forecast.target_datetime == rows.datetime.iloc[-1]
        if target:
            errors.append((abs(forecast.forecast - target) / target, abs(last - target) / target))
    assert not found
    assert sum(e for e, _ in errors) < sum(e for _, e in errors)


def test_forecast_after_a_spike_a_small_and_a_large_step(spark):
    series = {1: [10.0] * 6 + [5000.0, 10.0], 2: [10.0] * 6 + [10.01, 10.0], 3: [10.0] * 6 + [11.0, 10.0], 4: [0.0] * 8, 5: [10.0] * 7}
    rows = [(market, 1, 1, at, price) for market, prices in series.items() for at, price in enumerate(prices)]
    rows += [(5, 1, 1, 9, None)]
    history = spark.createDataFrame(rows, "type_id int, region_id long, station_id long, datetime long, all_avg double")
    found = {r.type_id: (r.target_datetime, r.forecast) for r in models.forecast_latest(history).collect()}
    assert found == {1: (7, 10.0), 2: (7, pytest.approx(10.012)), 3: (7, 11.0), 4: (7, 0.0)}


def test_late_manifests_equal_counting_pairs(spark):
    rng = random.Random(3)
    rows = [(k, k % 3, rng.randrange(60), rng.randrange(50)) for k in range(150)] + [(900, 7, 5, 5)]
    cycles = spark.createDataFrame(rows, "cycle_id long, scanner_id long, frame_ts long, w long")
    found = late_manifests(cycles.selectExpr("cycle_id", "scanner_id", "frame_ts", "timestamp_seconds(w) as written_at")).collect()
    pairs = {c: sum(s == s2 and f2 > f and w2 < w for _, s2, f2, w2 in rows) for c, s, f, w in rows}
    assert {r.cycle_id: r.overtaken_by for r in found} == {c: n for c, n in pairs.items() if n}
    delay = {c: float(w - f) for c, _, f, w in rows}
    assert all(r.delay_seconds == delay[r.cycle_id] for r in found)
