"""Statistics, reports and sketches over the archive against plain Python with exact fractions."""

import math
import os
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from statistics import fmean, pstdev

import bruteforce
import pandas as pd
import pytest

from bookflow.plans import archive

LIMIT = Decimal("99999999999.9999")


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def fetched(base):
    return pd.read_parquet(f"{base}/order_snapshots.parquet")


@pytest.fixture(scope="module")
def orders(base, fetched):
    """First-seen rows of valid cycles as dicts, nulls as None."""
    validity, *_ = bruteforce.replay(pd.read_parquet(f"{base}/poll_cycles.parquet"), fetched)
    rows = bruteforce.first_seen(fetched)
    rows = rows[rows.cycle_id.map(lambda c: c in validity and validity[c] is None)]
    found = [{k: None if pd.isna(v) else v for k, v in r.items()} for r in rows.to_dict("records")]
    for r in found:
        r["buy"] = bool(r["buy"])
        r["p"] = Decimal(repr(float(r["price"]))).quantize(Decimal("0.0001"), ROUND_HALF_UP)
    return found


@pytest.fixture(scope="module")
def history(spark, base):
    return [r.asDict() for r in archive.history_series(spark, base).collect()]


def money(x):
    """An exact value rounded half up to 4 places; None if it doesn't fit."""
    if x is None:
        return None
    ticks = math.floor(x * 10_000 + Fraction(1, 2))
    value = Decimal(ticks).scaleb(-4)
    return value if abs(value) <= LIMIT else None


def mean(rows):
    volume = sum(int(r["volume"]) for r in rows)
    return Fraction(sum(int(r["volume"]) * Fraction(r["p"]) for r in rows)) / volume if volume else None


def grouped(rows, *keys):
    groups = defaultdict(list)
    for r in rows:
        groups[tuple(r[k] for k in keys)].append(r)
    return groups


MARKET = ("cycle_id", "type_id", "region_id", "station_id")


def results(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


@pytest.mark.parametrize("side", ["buy", "sell"])
def test_side_statistics(spark, base, orders, side):
    best = max if side == "buy" else min
    query = archive.buy_side_stats if side == "buy" else archive.sell_side_stats
    found = results(query(spark, base), *MARKET)
    wanted = grouped([r for r in orders if r["buy"] == (side == "buy")], *MARKET)
    assert found.keys() == wanted.keys()
    for key, rows in wanted.items():
        r, exact = found[key], mean(rows)
        assert (r[f"{side}_volume"], r[f"{side}_count"]) == (sum(int(x["volume"]) for x in rows), len(rows))
        assert r["max_buy" if side == "buy" else "min_sell"] == best(x["p"] for x in rows)
        assert r[f"{side}_avg"] == money(exact)
        if exact is not None:
            variance = sum(int(x["volume"]) * (Fraction(x["p"]) - exact) ** 2 for x in rows) / sum(int(x["volume"]) for x in rows)
            assert float(r[f"{side}_stddev"]) == pytest.approx(math.sqrt(variance), abs=1.01e-4)


def test_market_totals_and_outliers(spark, base, orders):
    markets = grouped(orders, *MARKET)
    found = results(archive.market_totals(spark, base), *MARKET)
    assert {k: (r.all_volume, r.all_avg, r.all_count) for k, r in found.items()} == {k: (sum(int(r["volume"]) for r in rows), money(mean(rows)), len(rows)) for k, rows in markets.items()}
    wanted = {}
    for key, rows in markets.items():
        average = money(mean(rows))
        for r in rows if average else ():
            if Fraction(r["price"]) >= 10 * Fraction(average) or 10 * Fraction(r["price"]) <= Fraction(average):
                wanted[key[0], r["order_id"]] = r["price"] / float(average)
    outliers = results(archive.price_outliers(spark, base), "cycle_id", "order_id")
    assert {k: r.ratio for k, r in outliers.items()} == pytest.approx(wanted)


def test_markets_without_a_history_row(spark, base, orders):
    wanted = {}
    for key, rows in grouped(orders, *MARKET).items():
        buys = sum(r["buy"] for r in rows)
        reason = "null_station" if key[3] is None else "buy_only" if buys == len(rows) else "sell_only" if not buys else None
        if reason:
            wanted[key] = (reason, buys, len(rows) - buys)
    assert {k: (r.reason, r.buy_count, r.sell_count) for k, r in results(archive.one_sided_markets(spark, base), *MARKET).items()} == wanted


def test_types_and_categories(spark, base, orders):
    sides = lambda rows: [[r for r in rows if r["buy"] == side] for side in (True, False)]
    volume = lambda rows: sum(int(r["volume"]) for r in rows)
    wanted = {}
    for key, rows in grouped(orders, "cycle_id", "type_id").items():
        buys, sells = sides(rows)
        wanted[key] = (volume(buys), volume(sells), len(buys), len(sells), max((r["p"] for r in buys), default=None), min((r["p"] for r in sells), default=None), money(mean(buys)), money(mean(sells)))
    columns = ("buy_volume", "sell_volume", "buy_count", "sell_count", "max_buy", "min_sell", "buy_avg", "sell_avg")
    assert {k: tuple(r[c] for c in columns) for k, r in results(archive.type_frame(spark, base), "cycle_id", "type_id").items()} == wanted
    categories = pd.read_parquet(f"{base}/item_types.parquet").set_index("type_id").category.to_dict()
    by_category = grouped([r | {"category": categories.get(r["type_id"])} for r in orders], "cycle_id", "category")
    found = {k: tuple(r[c] for c in ("buy_orders", "sell_orders", "buy_volume", "sell_volume")) for k, r in results(archive.category_volume(spark, base), "cycle_id", "category").items()}
    assert found == {k: (*map(len, sides(rows)), *map(volume, sides(rows))) for k, rows in by_category.items()}


def test_spikes_and_compaction(spark, base, history):
    wanted = {}
    for key, rows in grouped(history, "type_id", "region_id", "station_id").items():
        past = []
        for r in sorted(rows, key=lambda r: r["datetime"]):
            x = r["all_avg"]
            if x is None:
                continue
            # Only the six rows just before count, and all of them need a mean.
            before = [y["all_avg"] for y in sorted(rows, key=lambda y: y["datetime"]) if y["datetime"] < r["datetime"]][-6:]
            past = [float(y) for y in before if y is not None]
            if len(past) == 6 and pstdev(past) > 0 and abs(float(x) - fmean(past)) > 3 * pstdev(past):
                wanted[(*key, r["datetime"])] = (float(x) - fmean(past)) / pstdev(past)
    found = results(archive.price_spikes(spark, base), "type_id", "region_id", "station_id", "datetime")
    assert {k: r.z for k, r in found.items()} == pytest.approx(wanted, rel=1e-6)
    compacted = archive.compact_history(spark, base).collect()
    assert sorted(map(str, (r.asDict() for r in compacted))) == sorted(map(str, history))


def test_cross_region_arbitrage(spark, base, history):
    latest = [max(rows, key=lambda r: r["datetime"]) for rows in grouped(history, "type_id", "region_id", "station_id").values()]
    wanted = {}
    for (kind,), rows in grouped(latest, "type_id").items():
        pairs = [(-(b["max_buy"] - a["min_sell"]), a["region_id"], a["station_id"], b["region_id"], b["station_id"]) for a in rows for b in rows if a["region_id"] != b["region_id"] and b["max_buy"] > a["min_sell"]]
        if pairs:
            wanted[kind] = min(pairs)
    found = {r.type_id: (-r.gap, r.ask_region_id, r.ask_station_id, r.bid_region_id, r.bid_station_id) for r in archive.cross_region_arbitrage(spark, base).collect()}
    assert found == wanted


def test_sketches_keep_their_error(spark, base, fetched, orders):
    close = lambda found, exact: found.keys() == exact.keys() and all(abs(found[k] - n) <= 0.05 * n for k, n in exact.items())
    assert close({r.region_id: r.est_orders for r in archive.approx_distinct_orders(spark, base).collect()}, fetched.groupby("region_id").order_id.nunique().to_dict())
    markets = fetched.drop_duplicates(["cycle_id", "type_id", "region_id", "station_id"]).groupby("cycle_id").size().to_dict()
    assert close({r.cycle_id: r.est_markets for r in archive.approx_markets_per_cycle(spark, base).collect()}, markets)
    counts, n = fetched.type_id.value_counts().to_dict(), len(fetched)
    heavy = {r.type_id: r.est_rows for r in archive.approx_heavy_types(spark, base).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * n} <= heavy.keys() and all(counts[k] >= 0.009 * n and abs(counts[k] - c) <= 0.001 * n for k, c in heavy.items())
    prices = {k: sorted(r["price"] for r in rows) for k, rows in grouped([r | {"side": "buy" if r["buy"] else "sell"} for r in orders], "type_id", "side").items()}
    found = results(archive.approx_price_quantiles(spark, base), "type_id", "side")
    assert {k: r.n for k, r in found.items()} == {k: len(v) for k, v in prices.items()}
    for key, own in prices.items():
        for value, share in ((found[key].p50, 0.5), (found[key].p90, 0.9)):
            ranks = [i for i, p in enumerate(own, 1) if p == value]
            assert ranks and min(abs(i - math.ceil(share * len(own))) for i in ranks) <= max(1, 0.01 * len(own))


def test_quality_report(spark, base, fetched):
    """Repeats are counted from places; the rest counts every row."""
    found = {r.cycle_id: (r.rows, r.repeated_rows, r.null_price, r.zero_volume) for r in archive.archive_quality_report(spark, base).collect()}
    places = Counter(fetched.drop_duplicates(["cycle_id", "region_rank", "page_no", "item_pos"]).cycle_id)
    assert found == {c: (len(g), len(g) - places[c], int(g.price.isna().sum()), int((g.volume == 0).sum())) for c, g in fetched.groupby("cycle_id")}
