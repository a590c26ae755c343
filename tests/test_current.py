"""The stored book: replaced regions, stopping and going on, and the archive as a stream."""

import os

import pytest

from bookflow.plans import archive, namespaces
from bookflow.sinks.stored_book import StoredBook


def same(a, b):
    return sorted(map(str, a.collect())) == sorted(map(str, b.collect()))


@pytest.fixture
def orders(spark):
    return lambda *rows: spark.createDataFrame(rows, "id string, region_id long").selectExpr(
        "1 type_id", "region_id", "2L station_id", "id", "3 volume_entered", "3 volume", "1 min_volume", "true buy", "2.5D price",
        "'2026-01-01T00:00:00' issued_date", "'30' duration",
    )


@pytest.fixture
def regions(spark):
    return lambda *ids: spark.createDataFrame([(i,) for i in ids], "region_id long")


def test_old_versions_go_while_a_reader_is_open(tmp_path, spark, orders, regions):
    """Only what this writer wrote is removed, and only what the last commits don't show."""
    path = tmp_path / "book"
    earlier = StoredBook(spark, str(path), kept=2)
    earlier.replace(orders(("old", 1), ("stays", 2)), regions(1, 2), (1, 1))
    book = StoredBook(spark, str(path), kept=2)
    folders = lambda: len(list(path.glob("rows/version=*/region_id=1")))
    for i in range(2, 9):
        before = book.rows()
        book.replace(orders((f"o{i}", 1)), regions(1), (i, i))
        assert sorted(r.id for r in before.collect()) == sorted([f"o{i - 1}" if i > 2 else "old", "stays"])
    assert sorted(r.id for r in book.rows().collect()) == ["o8", "stays"]
    # The earlier writer's version, the current one and the two before it.
    assert folders() == 4


def test_a_draft_shows_once_it_is_published(tmp_path, spark, orders, regions):
    book = StoredBook(spark, str(tmp_path / "book"), kept=5)
    for i in (1, 2, 4, 5):
        book.replace(orders((f"o{i}", i % 2)), regions(i % 2), (i * 100, i))
    ids = lambda b: sorted(r.id for r in b.rows().collect())
    draft = book.draft_before((300, 3))
    assert draft.position() == (200, 2) and ids(draft) == ["o1", "o2"]
    draft.replace(orders(("late", 1)), regions(1), (300, 3))
    assert ids(book) == ["o4", "o5"] and ids(draft) == ["late", "o2"]
    draft.publish()
    assert ids(book) == ["late", "o2"] and book.position() == (300, 3)
    assert ids(book.draft_before((1, 1))) == []
    for i in range(6, 14):
        book.replace(orders((f"o{i}", 1)), regions(1), (i * 100, i))
    # Nothing touched the other region since; its rows must outlive the states that replaced them.
    assert ids(book) == ["o13", "o2"]
    assert book.draft_before((300, 3)) is None


def test_replacing_regions(spark, tmp_path, orders, regions):
    book = StoredBook(spark, str(tmp_path / "book"))
    assert book.position() is None and book.rows().count() == 0
    book.replace(orders(("a", 1), ("b", 2), ("c", 3)), regions(1, 2, 3), (100, 7))
    # Region 1 came back empty, region 2 changed, region 3 was not polled.
    book.replace(orders(("d", 2)), regions(1, 2), (200, 8))
    assert sorted((r.id, r.region_id) for r in book.rows().collect()) == [("c", 3), ("d", 2)]
    assert book.position() == (200, 8)


def test_namespaces_keep_or_reset_tables(spark, tmp_path):
    place = str(tmp_path / "shop")
    namespaces.set_up(spark, "shop_test", place)
    spark.sql("INSERT INTO shop_test.orders SELECT 1, 2, 3, 'x', 4, 4, 1, true, 2.5, 'now', '30'")
    rows = lambda: {(r.table_name, r.row_count) for r in namespaces.contents(spark, ["shop_test"]).collect()}
    namespaces.set_up(spark, "shop_test", place)
    assert rows() == {("orders", 1), ("history", 0)}
    namespaces.set_up(spark, "shop_test", place, reset=True)
    assert rows() == {("orders", 0), ("history", 0)}
