"""Jobs over the landed feed (``poll_cycles`` + ``feed_pages``).

Landed cycles are checked page by page and item by item, flattened into the
archive layout, and applied to their own order book in frame order, the
same way archived cycles are.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookflow.operators import cycles as cyc
from bookflow.operators import stats
from bookflow.operators.dedup import ARRIVAL
from bookflow.operators.replay import ArchiveReplay
from bookflow.session import store_rows, scratch_path
from bookflow.sinks import tables as sink
from bookflow.sinks.stored_book import StoredBook
from bookflow.sources import landing as feedsrc
from bookflow.sources import tables as src

# First reason that applies when a landed cycle may not be loaded.
CYCLE_RULES = ["bad_page", "broken_chain", "missing_key", "null_value", "bad_type"]


class LandedFeed:
    """The landed pages of one folder.

    Page bodies are decoded once and stored under the checkpoint folder, and so are the chains and
    the typed items; whatever a job asks for reads those.
    """

    def __init__(self, spark: SparkSession, base_dir: str | None = None, cycles: DataFrame | None = None, pages: DataFrame | None = None):
        self.spark = spark
        self.cycles = cycles if cycles is not None else src.poll_cycles(spark, base_dir)
        self.raw_pages = pages if pages is not None else src.feed_pages(spark, base_dir)
        self.pages = feedsrc.landed_pages(self.raw_pages, self.cycles)

    @cached_property
    def parsed(self) -> DataFrame:
        return store_rows(feedsrc.parse_pages(self.pages))

    @cached_property
    def walked(self) -> DataFrame:
        return store_rows(feedsrc.walk_chains(self.parsed, self.cycles))

    @cached_property
    def items(self) -> DataFrame:
        """Typed items with their flags; ``first`` marks the first-seen item of each id."""
        w = Window.partitionBy("cycle_id", "order_id").orderBy(*ARRIVAL)
        typed = feedsrc.typed_items(feedsrc.chain_items(self.parsed, self.walked, self.cycles))
        return store_rows(typed.withColumn("first", F.row_number().over(w) == 1))

    def typed(self) -> DataFrame:
        return self.items.select(*[c for c, _ in sink.ARCHIVE_COLUMNS])

    def rejected_items(self) -> DataFrame:
        c = self.items
        reason = (
            F.when(F.col("missing_key"), F.lit("missing_key"))
            .when(F.col("first") & F.col("null_value"), F.lit("null_value"))
            .when(F.col("first") & F.col("bad_type"), F.lit("bad_type"))
        )
        return c.select("cycle_id", "region_id", "page_no", "item_pos", "order_id", reason.alias("reason")).where(
            F.col("reason").isNotNull()
        )

    def first_seen(self) -> DataFrame:
        return self.items.where("first")

    def precheck(self) -> dict[int, str]:
        """Landed cycles that break a page or item rule, with the first rule broken."""
        return {r.cycle_id: r.reason for r in self.precheck_rows().collect()}

    def precheck_rows(self) -> DataFrame:
        """(cycle_id, reason) of landed cycles that break a page or item rule."""
        chain_pages = self.walked.where(F.col("chain_pos").isNotNull()).select("cycle_id", "region_id", "page_no", "url")
        bad_page = self.parsed.where(F.col("reason").isNotNull()).join(
            chain_pages, ["cycle_id", "region_id", "page_no", "url"], "left_semi"
        ).select("cycle_id", F.lit(0).alias("rule"))
        broken = self.walked.where(F.col("ends").isin("no_page_one", "missing_target", "loop")).select(
            "cycle_id", F.lit(1).alias("rule")
        )
        c = self.items
        broken_rule = F.when(F.col("missing_key"), 2).when(F.col("first") & F.col("null_value"), 3).when(F.col("first") & F.col("bad_type"), 4)
        bad_item = c.select("cycle_id", broken_rule.alias("rule")).where("rule is not null")
        found = bad_page.unionByName(broken).unionByName(bad_item).groupBy("cycle_id").agg(F.min("rule").alias("rule"))
        names = F.array(*[F.lit(r) for r in CYCLE_RULES])
        return found.select("cycle_id", F.element_at(names, F.col("rule") + 1).alias("reason"))

    def replay(self) -> ArchiveReplay:
        return ArchiveReplay(
            self.cycles, first_seen_rows=self.first_seen(), stored_as="pages", prechecked=self.precheck()
        )


def rejected_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed pages that are not usable feed pages, with the first reason."""
    return feedsrc.rejected_pages(feedsrc.parse_pages(LandedFeed(spark, base_dir).pages))


def archive_landed_pages(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flatten landed pages into typed order rows; write them and the quarantined pages."""
    feed = LandedFeed(spark, base_dir)
    base = out_dir or scratch_path(spark, "landed_archive")
    sink.write_archive(feed.typed(), f"{base}/archive")
    sink.write_quarantine(feedsrc.rejected_pages(feed.parsed), f"{base}/rejected_pages")
    return sink.read_archive(spark, f"{base}/archive")


def page_chain_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each polled region's page chain got and how it ended."""
    w = LandedFeed(spark, base_dir).walked
    return w.where(F.col("chain_pos").isNull()).select(
        "cycle_id", "region_id", "pages_read", "items", "ends", "unreached_pages"
    )


def rejected_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return LandedFeed(spark, base_dir).rejected_items()


def orphan_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed page sets that no manifest claims."""
    pages = src.feed_pages(spark, base_dir).dropDuplicates()
    known = src.poll_cycles(spark, base_dir).select("cycle_id")
    return pages.join(known, "cycle_id", "left_anti").groupBy("cycle_id", "region_id").agg(
        F.count("*").alias("pages"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def landing_cycle_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return LandedFeed(spark, base_dir).replay().valid_cycles()


def _load(spark: SparkSession, base_dir: str, base: str) -> None:
    """Write what the landed cycles give: rejects, region counts, load audit, history and book."""
    feed = LandedFeed(spark, base_dir)
    replay = feed.replay()
    sink.write_quarantine(feedsrc.rejected_pages(feed.parsed), f"{base}/rejected_pages")
    sink.write_quarantine(feed.rejected_items(), f"{base}/rejected_items")
    landed = feed.cycles.where("stored_as = 'pages'")
    sink.write_quarantine(cyc.region_counts(landed, feed.typed()), f"{base}/region_counts")
    sink.write_quarantine(cyc.load_audit(landed, feed.typed()), f"{base}/load_audit")
    # Every failed cycle is known before the first write of the book.
    replay.validity()
    sink.write_history(stats.history_frame(stats.market_moments(replay.valid_rows())), f"{base}/market_history")
    if replay.last_position():
        StoredBook(spark, f"{base}/order_book").replace(replay.book(), replay.replaced_regions(), replay.last_position())


def ingest_landing(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the landed feed into a new book and return it.

    Rejected pages and items, orders fetched per region, the load audit and the history frames
    are written beside it. The book is committed last: only then do the cycles count as loaded.
    """
    base = out_dir or scratch_path(spark, "landing")
    _load(spark, base_dir, base)
    return StoredBook(spark, f"{base}/order_book").rows()


def landing_history(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The history frames that loading the landed feed writes, one for each valid cycle."""
    base = out_dir or scratch_path(spark, "landing")
    _load(spark, base_dir, base)
    return sink.read_history(spark, f"{base}/market_history")
