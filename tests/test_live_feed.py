"""Paged feeds are followed to their end and land as the landing jobs read them."""

import json

from bookflow.plans import landing
from bookflow.sources import tables as src
from bookflow.sources.live import capture_cycle
from bookflow.sources.order_feed import next_link, register


def serve(folder, region, pages):
    """Write made-up pages of one region; each is (order ids, number of the next page)."""
    (folder / str(region)).mkdir(parents=True)
    for no, (ids, following) in enumerate(pages, 1):
        items = [{"type": 1, "stationID": 5, "id": i, "volumeEntered": 9, "volume": 9, "minVolume": 1, "buy": False, "price": 2.5, "issued": "2026-01-01T00:00:00", "duration": 30} for i in ids]
        link = {"next": {"href": f"file://{folder}/{region}/{following}"}} if following else {}
        (folder / str(region) / str(no)).write_text(json.dumps({"items": items} | link))


def test_captured_cycle_loads(spark, tmp_path):
    feed, out = tmp_path / "feed", str(tmp_path / "out")
    serve(feed, 7, [([1, 2], 2), ([3], None)])
    serve(feed, 8, [([], None)])
    endpoint = f"file://{feed}/{{region_id}}/1"
    assert capture_cycle(spark, endpoint, [7, 8, 7], out, cycle_id=1)
    assert capture_cycle(spark, endpoint, [7], out, cycle_id=2, cycle_no=1)
    pages = src.feed_pages(spark, out).collect()
    assert sorted((p.cycle_id, p.region_id, p.page_no) for p in pages) == [(1, 7, 1), (1, 7, 2), (1, 8, 1), (2, 7, 1), (2, 7, 2)]
    assert all(p.body == (feed / str(p.region_id) / str(p.page_no)).read_text() for p in pages)
    manifest = src.poll_cycles(spark, out).where("cycle_id = 1").first()
    assert (manifest.regions, manifest.stored_as) == ([7, 8, 7], "pages")
    assert manifest.started_at.timestamp() - 1 <= manifest.frame_ts <= manifest.written_at.timestamp()
    assert sorted(r.id for r in landing.ingest_landing(spark, out).collect()) == ["1", "2", "3"]


def test_a_broken_or_circular_chain_lands_without_a_manifest(spark, tmp_path):
    feed, out = tmp_path / "feed", str(tmp_path / "out")
    serve(feed, 7, [([1], None)])
    serve(feed, 8, [([2], 2), ([3], 1)])
    serve(feed, 9, [([4], 5)])
    endpoint = f"file://{feed}/{{region_id}}/1"
    assert capture_cycle(spark, endpoint, [7], out, cycle_id=1)
    assert not capture_cycle(spark, endpoint, [7, 8], out, cycle_id=2)
    assert not capture_cycle(spark, endpoint, [9], out, cycle_id=3)
    assert not capture_cycle(spark, endpoint, [10], out, cycle_id=4)
    assert [r.cycle_id for r in src.poll_cycles(spark, out).collect()] == [1]
    assert {r.cycle_id for r in landing.orphan_pages(spark, out).collect()} == {2, 3, 4}


def test_feed_as_a_data_source(spark, tmp_path):
    serve(tmp_path, 7, [([1], 2), ([2], None)])
    serve(tmp_path, 8, [([3], 2)])
    register(spark)
    feed = spark.read.format("order_feed").option("endpoint", f"file://{tmp_path}/{{region_id}}/1")
    pages = feed.option("regions", "8,7,8").load()
    assert pages.rdd.getNumPartitions() == 2
    assert sorted((p.region_id, p.page_no, p.error is None) for p in pages.collect()) == [(7, 1, True), (7, 2, True), (8, 1, True), (8, 2, False)]
    assert feed.option("regions", "").load().count() == 0


def test_next_link():
    assert next_link('{"next": {"href": "u"}}') == "u"
    assert [next_link(body) for body in ("", "<html>", "[]", "3", '{"next": null}', '{"next": {}}', '{"items": []}')] == [None] * 7
