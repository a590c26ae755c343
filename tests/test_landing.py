"""Landed-page rules on small handmade pages."""

import json
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from bookflow.plans.landing import LandedFeed
from bookflow.sources.landing import chain_positions, typed_items

MANIFEST = "cycle_id long, scanner_id long, cycle_no int, started_at timestamp, frame_ts long, regions array<long>, stored_as string, written_at timestamp"
PAGE = "cycle_id long, region_id long, page_no int, url string, fetched_at timestamp, body string"
T = datetime(2026, 1, 1)


def _item(oid, buy, **extra):
    item = {"type": 34, "stationID": 600, "id": oid, "volumeEntered": 5, "volume": 5, "minVolume": 1,
            "buy": buy, "price": 4.0, "issued": "2026-01-01T00:00:00", "duration": 90}
    item.update(extra)
    return item


def _page(cycle, region, no, items, nxt=None, raw=None):
    url = f"file:///landing/{cycle}/{region}/page-{no}.json"
    if raw is None:
        body = {"items": items}
        if nxt is not None:
            body["next"] = {"href": f"file:///landing/{cycle}/{region}/page-{nxt}.json"}
        raw = json.dumps(body)
    return (cycle, region, no, url, T, raw)


def _feed(spark, manifests, pages):
    cycles = spark.createDataFrame(manifests, MANIFEST)
    return LandedFeed(spark, cycles=cycles, pages=spark.createDataFrame(pages, PAGE))


def test_truthiness_and_typed_values(spark):
    values = [None, 0, "", [], {}, False, 2, "false", "0", True, [0], {"a": 1}]
    items = [_item(str(1000 + k), v) for k, v in enumerate(values)]
    items.append(_item(5000035832, True, regionID=99))  # numeric id, payload region ignored
    feed = _feed(spark, [(1, 1, 0, T, 100, [7], "pages", T)], [_page(1, 7, 1, items)])
    rows = {r.order_id: r for r in feed.typed().collect()}
    got = [rows[str(1000 + k)].buy for k in range(len(values))]
    assert got == [False, False, False, False, False, False, True, True, True, True, True, True]
    assert rows["5000035832"].region_id == 7
    assert rows["1000"].duration == "90"


def test_cycle_rules(spark):
    manifests = [
        (1, 1, 0, T, 100, [7, 8], "pages", T),  # region 8 has no page 1
        (2, 1, 1, T, 200, [7], "pages", T),  # loop back to page 1
        (3, 1, 2, T, 300, [7], "pages", T),  # an item lacks stationID
        (4, 1, 3, T, 400, [7], "pages", T),  # first-seen price is null
        (5, 1, 4, T, 500, [7], "pages", T),  # later copy has a null price: fine
        (6, 1, 5, T, 600, [7], "pages", T),  # not JSON
        (7, 1, 6, T, 700, [7], "pages", T),  # first-seen volume is no whole number
        (8, 1, 7, T, 800, [7], "pages", T),  # later copy has a volume that is none: fine
    ]
    no_station = _item("31", True)
    del no_station["stationID"]
    pages = [
        _page(1, 7, 1, [_item("11", True)]),
        _page(2, 7, 1, [_item("21", True)], nxt=2),
        _page(2, 7, 2, [_item("22", False)], nxt=1),
        _page(3, 7, 1, [no_station]),
        _page(4, 7, 1, [_item("41", True, price=None)]),
        _page(5, 7, 1, [_item("51", True)], nxt=2),
        _page(5, 7, 2, [_item("51", False, price=None)]),
        _page(6, 7, 1, [], raw="<html>busy</html>"),
        _page(7, 7, 1, [_item("71", True, volume=2.5)]),
        _page(8, 7, 1, [_item("51", True), _item("51", True, volume="many")]),
    ]
    feed = _feed(spark, manifests, pages)
    status = {r.cycle_id: r.reason for r in feed.replay().valid_cycles().collect()}
    assert status == {1: "broken_chain", 2: "broken_chain", 3: "missing_key", 4: "null_value", 5: None, 6: "bad_page", 7: "bad_type", 8: None}
    chains = {(r.cycle_id, r.region_id): r.ends for r in feed.walked.where("chain_pos is null").collect()}
    assert chains[(1, 8)] == "no_page_one" and chains[(2, 7)] == "loop" and chains[(6, 7)] == "bad_page"
    book = {r.id: r for r in feed.replay().book().collect()}
    assert set(book) == {"51"} and book["51"].buy is True


def walk(pages):
    """Follow one region's links page by page: the urls read, and how the chain ends."""
    by_url, read = {p["url"]: p for p in sorted(pages, key=lambda p: -p["page_no"])}, []
    page = min((p for p in pages if p["page_no"] == 1), key=lambda p: p["url"], default=None)
    if page is None:
        return [], "no_page_one"
    while True:
        read.append(page["url"])
        if page["next"] is None:
            return read, "last_page"
        if page["next"] not in by_url:
            return read, "missing_target"
        if page["next"] in read:
            return read, "loop"
        page = by_url[page["next"]]


def test_chains_of_any_shape(spark):
    """Made-up links: long chains, loops into the middle, links to nowhere, pages that no chain reaches."""
    rng = random.Random(4)
    pages = {}
    for region in range(40):
        n = rng.choice([1, 2, 3, 9, 33])
        order = rng.sample(range(1, n + 1), n)
        following = dict(zip(order, order[1:] + [rng.choice([None, 99, order[0], order[n // 2]])], strict=True))
        if region % 5 == 0:
            following[rng.randint(1, n)] = rng.randint(1, n)
        pages[region] = [{"page_no": k, "url": f"u{k}", "next": f"u{v}" if v else None} for k, v in following.items() if region != 7 or k > 1]
    body = lambda p: json.dumps({"items": [1, 2]} | ({"next": {"href": p["next"]}} if p["next"] else {}))
    landed = [(1, region, p["page_no"], p["url"], T, body(p)) for region, own in pages.items() for p in own]
    walked = _feed(spark, [(1, 1, 0, T, 100, [*pages, 50], "pages", T)], landed).walked.collect()
    positions = {(r.region_id, r.url): r.chain_pos for r in walked if r.chain_pos is not None}
    summary = {r.region_id: (r.pages_read, r["items"], r.ends, r.unreached_pages) for r in walked if r.chain_pos is None}
    expected = {region: walk(own) for region, own in pages.items()}
    assert positions == {(region, url): i for region, (read, _) in expected.items() for i, url in enumerate(read)}
    assert summary == {region: (len(read), 2 * len(read), ends, len(pages[region]) - len(read)) for region, (read, ends) in expected.items()} | {50: (0, 0, "no_page_one", 0)}


@pytest.mark.parametrize("links", [{1: 2, 2: 3}, {1: 3, 3: 2}, {1: 2, 2: 1}, {2: 3}, {1: 2, 3: 4}, {1: 2, 2: 2, 3: 1}])
def test_chain_positions_follow_the_links(spark, links):
    pages = [(1, 1, f"u{n}", n, True, n in links, f"u{links.get(n)}") for n in (1, 2, 3)]
    table = spark.createDataFrame(pages, "cycle_id long, region_id long, url string, page_no int, is_object boolean, has_next boolean, next_href string")
    want, at = {}, 1
    while at in (1, 2, 3) and at not in want:
        want[at] = len(want)
        at = links.get(at)
    found = chain_positions(table).collect()
    assert {r.url: r.chain_pos for r in found} == {f"u{n}": want.get(n) for n in (1, 2, 3)}
    assert {r.url for r in found if r.linked} == {f"u{n}" for n, to in links.items() if to < 4}


def test_each_value_is_typed_once(spark):
    """Finding the JSON type of a value costs more than reading it."""
    body = """{"type": 5, "stationID": 6e1, "id": 7, "volumeEntered": 1.5, "volume": 3000000000, "minVolume": "1", "buy": 1, "price": 2, "issued": 8, "duration": null}"""
    items = spark.createDataFrame([(1, 1, 0, 0, 0, body)], "cycle_id long, region_id long, region_rank int, page_no int, item_pos int, body string")
    typed = typed_items(items.withColumn("item", F.parse_json("body")))
    spark.conf.set("spark.sql.debug.maxToStringFields", 1000)
    assert typed._jdf.queryExecution().optimizedPlan().toString().count("schema_of_variant(") <= 10
    spark.conf.unset("spark.sql.debug.maxToStringFields")
    assert typed.first()[5:] == ("7", 5, 60, None, None, None, True, 2.0, "8", None, False, True, True)
