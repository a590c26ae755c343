"""Landed feed pages: validation, page-chain walk and flattening into order rows.

A landed cycle holds, per polled region, the pages as fetched. Page 1 is
the first page; each page names the next one in ``next.href``. Pages are
parsed once into VARIANT. Only per-page metadata (url, link, flags, item
count) goes through the chain walk; page bodies never leave their
partitions until the items of reached pages are exploded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookflow.functions import feed
from bookflow.operators.cycles import cycle_regions, landed_cycles
from bookflow.session import store_rows

PAGE_KEY = ["cycle_id", "region_id", "url"]

# Keys of an item whose values must be 32-bit whole numbers.
INT_KEYS = ["type", "volumeEntered", "volume", "minVolume"]


def landed_pages(pages: DataFrame, cycles: DataFrame) -> DataFrame:
    """Distinct page rows of cycles whose manifest says the cycle is stored as pages."""
    manifests = landed_cycles(cycles).select("cycle_id")
    first = F.struct("fetched_at", "body")
    once = pages.groupBy("cycle_id", "region_id", "page_no", "url").agg(F.min(first).alias("_first"))
    # A page that was fetched again counts once, as it was first seen.
    return once.select("cycle_id", "region_id", "page_no", "url", "_first.*").join(manifests, "cycle_id", "left_semi")


def parse_pages(pages: DataFrame) -> DataFrame:
    """Decode every page body once and derive its validity and its link.

    ``reason`` is the first rule the page breaks: ``not_json``,
    ``not_object``, ``no_items`` (no ``items`` array) or ``bad_next`` (a
    ``next`` key whose value is not an object with a string ``href``).
    """
    v = F.col("_v")
    parsed = pages.withColumn("_v", F.try_parse_json("body")).withColumns({"_items": feed.field(v, "items"), "_next": feed.field(v, "next")})
    nxt = F.col("_next")
    href = feed.field(nxt, "href")
    good_next = feed.is_object(feed.json_type(nxt)) & feed.is_string(feed.json_type(href))
    # The type of a whole page names every key below it, so it is looked up once.
    parsed = parsed.withColumns({"_object": feed.is_object(feed.json_type(v)), "_array": feed.is_array(feed.json_type(F.col("_items"))), "_good_next": good_next})
    good_next = F.col("_good_next")
    reason = (
        F.when(v.isNull(), F.lit("not_json"))
        .when(~F.col("_object"), F.lit("not_object"))
        .when(F.col("_items").isNull() | ~F.col("_array"), F.lit("no_items"))
        .when(nxt.isNotNull() & ~F.coalesce(good_next, F.lit(False)), F.lit("bad_next"))
    )
    items = F.when(F.col("_array"), F.try_variant_get(v, "$.items", "array<variant>"))
    return parsed.select(
        "cycle_id",
        "region_id",
        "page_no",
        "url",
        "fetched_at",
        reason.alias("reason"),
        F.coalesce("_object", F.lit(False)).alias("is_object"),
        items.alias("items"),
        nxt.isNotNull().alias("has_next"),
        F.when(good_next, F.try_variant_get(nxt, "$.href", "string")).alias("next_href"),
    )


def rejected_pages(parsed: DataFrame) -> DataFrame:
    """Pages that are not usable feed pages, with the first reason."""
    return parsed.where(F.col("reason").isNotNull()).select("cycle_id", "region_id", "page_no", "url", "reason")


def walk_chains(parsed: DataFrame, cycles: DataFrame) -> DataFrame:
    """Follow every polled region's page chain from page 1.

    Returns one row per reached page (``chain_pos`` from 0) and one summary row per polled
    region (``chain_pos`` NULL) with ``pages_read``, ``items``, ``ends`` and
    ``unreached_pages``. Only page metadata takes part: a few dozen bytes per page, however
    large the pages are.
    """
    polled = cycle_regions(landed_cycles(cycles)).select("cycle_id", "region_id")
    details = F.struct(
        "page_no",
        (F.col("is_object") & (F.coalesce("reason", F.lit("")) != "not_json")).alias("is_object"),
        F.col("items").isNotNull().alias("has_items"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        "has_next",
        "next_href",
    )
    landed = parsed.join(polled, ["cycle_id", "region_id"], "left_semi")
    # A url that landed under two page numbers is one page.
    pages = landed.groupBy(*PAGE_KEY).agg(F.min_by(details, "page_no").alias("page"), F.count("*").alias("copies"))
    pages = store_rows(pages.select(*PAGE_KEY, "copies", "page.*"))
    reached = pages.join(chain_positions(pages), PAGE_KEY)
    last = F.max_by(F.struct("is_object", "has_items", "has_next", "next_href", "linked"), "chain_pos")
    found = reached.groupBy("cycle_id", "region_id").agg(
        F.count("chain_pos").cast("int").alias("pages_read"),
        F.coalesce(F.sum(F.when(F.col("chain_pos").isNotNull(), F.col("n_items"))), F.lit(0)).alias("items"),
        F.coalesce(F.sum(F.when(F.col("chain_pos").isNull(), F.col("copies"))), F.lit(0)).cast("int").alias("unreached_pages"),
        last.alias("last"),
    )
    # The last page reached tells how the chain ended; it only links to a landed page if that was read before.
    ends = (
        F.when(F.coalesce("pages_read", F.lit(0)) == 0, "no_page_one")
        .when(~F.col("last.is_object"), "bad_page")
        .when(~F.col("last.has_next"), F.when(F.col("last.has_items"), "last_page").otherwise("bad_page"))
        .when(F.col("last.next_href").isNull(), "bad_page")
        .when(F.col("last.linked"), "loop")
        .otherwise("missing_target")
    )
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("pages_read", "items")]
    regions = polled.join(found, ["cycle_id", "region_id"], "left").select(
        "cycle_id", "region_id", *counts, ends.alias("ends"), F.coalesce("unreached_pages", F.lit(0)).alias("unreached_pages")
    )
    chain = reached.where("chain_pos is not null").select(*PAGE_KEY, "page_no", "chain_pos")
    return chain.unionByName(regions, allowMissingColumns=True)


def chain_positions(pages: DataFrame) -> DataFrame:
    """Each page's distance from page 1 along the links as ``chain_pos``, NULL if no chain leads to it.

    ``linked`` tells whether its link names a page that landed. Pages are mostly linked in the
    order in which they were fetched: where every link of a region leads to the page with the next
    number, the chain reaches as far as the first page without a link. Other links are followed by
    pointer doubling: each round every page learns the page twice as far ahead, and pages that the
    chain has reached pass on their distance. So a chain of n pages takes log2(n) rounds of
    one join, no region's pages stand in one task, and loops do no harm.
    """
    region = ["cycle_id", "region_id"]
    first = F.min(F.when(F.col("page_no") == 1, F.col("url")))
    starts = pages.groupBy(*region).agg(first.alias("first_url"), F.count("*").alias("n"))
    link = F.when(F.col("is_object") & F.col("has_next"), F.col("next_href"))
    targets = pages.select(*region, F.col("url").alias("ahead"), F.col("page_no").alias("ahead_no"), F.lit(True).alias("linked"))
    found = pages.select(*PAGE_KEY, "page_no", link.alias("ahead")).join(targets, [*region, "ahead"], "left")
    in_order = F.coalesce(F.col("ahead_no") == F.col("page_no") + 1, F.col("linked").isNull())
    links = found.groupBy(*region).agg(
        ((F.count_distinct("page_no") == F.count("*")) & F.min(in_order)).alias("in_order"),
        F.min(F.when(F.col("linked").isNull() & (F.col("page_no") > 0), F.col("page_no"))).alias("last_no"),
    )
    in_chain = F.col("first_url").isNotNull() & F.col("page_no").between(1, F.col("last_no"))
    state = store_rows(
        found.join(starts, region).join(links, region).select(
            *PAGE_KEY,
            F.coalesce("linked", F.lit(False)).alias("linked"),
            F.when(F.col("linked"), F.col("ahead")).alias("ahead"),
            F.when(F.col("in_order"), F.when(in_chain, F.col("page_no") - 1)).when(F.col("url") == F.col("first_url"), 0).alias("chain_pos"),
            "n",
            "in_order",
        )
    )
    longest = state.where("not in_order").agg(F.max("n")).first()[0]
    known = state.where("in_order").select(*PAGE_KEY, "linked", "chain_pos")
    if longest is None:
        return known
    state = state.where("not in_order").drop("n", "in_order")
    for step in range((longest - 1).bit_length()):
        beyond = state.select(*region, F.col("url").alias("ahead"), F.col("ahead").alias("beyond"))
        own = F.struct("url", "linked", F.col("beyond").alias("ahead"), "chain_pos")
        passed_on = F.struct(
            F.col("ahead").alias("url"), F.lit(False).alias("linked"), F.lit(None).cast("string").alias("ahead"), (F.col("chain_pos") + 2**step).alias("chain_pos")
        )
        both = F.when(F.col("ahead").isNotNull() & F.col("chain_pos").isNotNull(), F.array(own, passed_on)).otherwise(F.array(own))
        told = state.join(beyond, [*region, "ahead"], "left").select(*region, F.inline(both))
        state = store_rows(told.groupBy(*PAGE_KEY).agg(F.max("linked").alias("linked"), F.max("ahead").alias("ahead"), F.min("chain_pos").alias("chain_pos")))
    return known.unionByName(state.drop("ahead"))


def chain_items(parsed: DataFrame, walked: DataFrame, cycles: DataFrame) -> DataFrame:
    """One row per item on a reached chain page, with arrival position and raw VARIANT."""
    reached = walked.where(F.col("chain_pos").isNotNull()).select("cycle_id", "region_id", "page_no", "url", "chain_pos")
    ranks = cycle_regions(landed_cycles(cycles))
    pages = parsed.where(F.col("items").isNotNull()).join(reached, ["cycle_id", "region_id", "page_no", "url"])
    return pages.join(ranks, ["cycle_id", "region_id"]).select(
        "cycle_id",
        "region_id",
        "region_rank",
        F.col("chain_pos").alias("page_no"),
        F.posexplode("items").alias("item_pos", "item"),
    ).withColumn("item_pos", F.col("item_pos").cast("int"))


def typed_items(items: DataFrame) -> DataFrame:
    """Convert raw items to the archive layout of typed order rows, with their contract flags.

    A JSON null or a missing key gives NULL; ``buy`` follows JSON
    truthiness; the polled region wins over any region in the payload.
    """
    place = ["cycle_id", "region_id", "region_rank", "page_no", "item_pos"]
    # Each value, its type and its whole number are worked out once, however often the rules below look at them.
    found = items.select(*place, *[feed.field(F.col("item"), key).alias(f"_{key}") for key in feed.ITEM_KEYS])
    found = found.withColumns({f"_{key}_is": feed.json_type(F.col(f"_{key}")) for key in feed.ITEM_KEYS})
    found = found.withColumns({f"_{key}_no": feed.whole(F.col(f"_{key}"), F.col(f"_{key}_is")) for key in ["id", "stationID", *INT_KEYS]})
    return found.select(
        *place,
        feed.as_digits(F.col("_id"), F.col("_id_is"), F.col("_id_no")).alias("order_id"),
        feed.as_int(F.col("_type_no")).alias("type_id"),
        F.col("_stationID_no").alias("station_id"),
        feed.as_int(F.col("_volumeEntered_no")).alias("volume_entered"),
        feed.as_int(F.col("_volume_no")).alias("volume"),
        feed.as_int(F.col("_minVolume_no")).alias("min_volume"),
        feed.truthy(F.col("_buy"), F.col("_buy_is")).alias("buy"),
        feed.as_double(F.col("_price"), F.col("_price_is")).alias("price"),
        feed.as_text(F.col("_issued"), F.col("_issued_is")).alias("issued_date"),
        feed.as_text(F.col("_duration"), F.col("_duration_is")).alias("duration"),
        *item_flags(),
    )


def item_flags() -> list[Column]:
    """Whether a raw item, as a column for each key, breaks a rule of the feed contract.

    ``missing_key`` is checked on every item; ``null_value`` and
    ``bad_type`` apply to first-seen items only (first per id in arrival
    order across the cycle's regions).
    """
    missing = F.lit(False)
    for key in feed.ITEM_KEYS:
        missing = missing | F.col(f"_{key}").isNull()
    null_keys = ["type", "id", "volume", "price", "issued", "duration"]
    nulls = F.lit(False)
    for key in null_keys:
        nulls = nulls | feed.is_json_null(F.col(f"_{key}"))

    def given(key):
        return F.col(f"_{key}").isNotNull() & ~feed.is_json_null(F.col(f"_{key}"))

    bad = (given("price") & ~feed.is_number(F.col("_price_is"))) | (given("stationID") & F.col("_stationID_no").isNull())
    for key in INT_KEYS:
        bad = bad | (given(key) & ~feed.fits_int(F.col(f"_{key}_no")))
    return [missing.alias("missing_key"), nulls.alias("null_value"), bad.alias("bad_type")]
