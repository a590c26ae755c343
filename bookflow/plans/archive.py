"""Jobs over the archived snapshots (``poll_cycles`` + ``order_snapshots``).

Each function takes a session and the folder holding the tables and returns
a DataFrame. Jobs that the scanner runs as table maintenance (history
backfill, book replay, compaction) also write their table, under
``out_dir`` when given, else a fresh folder in the session's checkpoint
directory, and return the rows read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookflow.operators import approx, quality, stats
from bookflow.operators import book as bookops
from bookflow.operators import cycles as cyc
from bookflow.operators import dedup
from bookflow.operators import history as hist
from bookflow.operators import snapshots as snaps
from bookflow.operators.replay import ArchiveReplay, small
from bookflow.session import scratch_path
from bookflow.sinks import tables as sink
from bookflow.sinks.stored_book import StoredBook
from bookflow.sources import tables as src


def replay_archive(spark: SparkSession, base_dir: str) -> ArchiveReplay:
    return ArchiveReplay(src.poll_cycles(spark, base_dir), src.order_snapshots(spark, base_dir))


def dedup_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-seen row of every order id in each archived cycle."""
    return dedup.first_seen(dedup.by_order_id(src.order_snapshots(spark, base_dir)))


def duplicate_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return dedup.duplicate_orders(dedup.by_order_id(src.order_snapshots(spark, base_dir)))


def region_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return cyc.region_counts(cyc.archive_cycles(src.poll_cycles(spark, base_dir)), src.order_snapshots(spark, base_dir))


def load_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return cyc.load_audit(cyc.archive_cycles(src.poll_cycles(spark, base_dir)), src.order_snapshots(spark, base_dir))


def cycle_timing(spark: SparkSession, base_dir: str) -> DataFrame:
    return cyc.cycle_timing(src.poll_cycles(spark, base_dir))


def late_manifests(spark: SparkSession, base_dir: str) -> DataFrame:
    return cyc.late_manifests(src.poll_cycles(spark, base_dir))


def valid_cycles(spark: SparkSession, base_dir: str) -> DataFrame:
    return replay_archive(spark, base_dir).valid_cycles()


def id_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return replay_archive(spark, base_dir).id_conflicts()


def store_book(replay: ArchiveReplay, path: str) -> StoredBook:
    """Apply the cycles to the stored book at ``path``; only regions they polled are replaced."""
    # Validity (and so every key-clash check) is settled before anything is written.
    replay.validity()
    book = StoredBook(replay.spark, path)
    if replay.last_position():
        book.replace(replay.book(), replay.replaced_regions(), replay.last_position())
    return book


def book_replay(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay every archived cycle into the stored book and return it."""
    return store_book(replay_archive(spark, base_dir), out_dir or scratch_path(spark, "order_book")).rows()


def book_at_time(spark: SparkSession, base_dir: str, as_of: int | None = None) -> DataFrame:
    """The book after every archived cycle stamped at or before ``as_of``.

    Without ``as_of`` the midpoint between the first and last archived frame
    is used.
    """
    replay = replay_archive(spark, base_dir)
    if as_of is None:
        frames = [c[2] for c in replay._meta.cycles]
        as_of = (min(frames) + max(frames)) // 2 if frames else 0
    return replay.book(as_of)


def book_changes(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the change feed of the book, once the book itself is committed, and return it."""
    base = out_dir or scratch_path(spark, "book_changes")
    replay = replay_archive(spark, base_dir)
    store_book(replay, f"{base}/order_book")
    changes = replay.book_changes()
    sink.spread(changes, "cycle_id").write.partitionBy("cycle_id").parquet(f"{base}/changes")
    return spark.read.schema(changes.schema).parquet(f"{base}/changes").select(*changes.columns)


def order_book_versions(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one row per version of each order, from which the book of any moment can be read."""
    path = out_dir or scratch_path(spark, "order_versions")
    sink.spread(replay_archive(spark, base_dir).versions(), "region_id").write.partitionBy("region_id").parquet(path)
    return sink.read_versions(spark, path)


def book_size_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return replay_archive(spark, base_dir).book_size_series()


def _valid_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return replay_archive(spark, base_dir).valid_rows()


def store_history(replay: ArchiveReplay, path: str) -> DataFrame:
    """Write the history frames of every valid cycle to ``path`` and return them."""
    sink.write_history(stats.history_frame(stats.market_moments(replay.market_rows())), path)
    return sink.read_history(replay.spark, path)


def history_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The history frames of every valid archived cycle, not yet written."""
    return stats.history_frame(stats.market_moments(replay_archive(spark, base_dir).market_rows()))


def history_series(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Backfill market history from the archive and write it to the history table."""
    return store_history(replay_archive(spark, base_dir), out_dir or scratch_path(spark, "market_history"))


def buy_side_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.buy_side_stats(_valid_rows(spark, base_dir))


def sell_side_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.sell_side_stats(_valid_rows(spark, base_dir))


def market_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.market_totals(_valid_rows(spark, base_dir))


def one_sided_markets(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.one_sided_markets(_valid_rows(spark, base_dir))


def type_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.type_frame(_valid_rows(spark, base_dir))


def history_frame_float32(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.history_frame_float32(_valid_rows(spark, base_dir))


def compact_history(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Backfill history as one partition per region and frame, then compact it."""
    path = out_dir or scratch_path(spark, "market_history")
    sink.write_history(history_rows(spark, base_dir), path)
    return sink.compact_history(spark, path, path.rstrip("/") + "-compacted")


def book_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The final replayed book, not written."""
    return replay_archive(spark, base_dir).book()


# ------------------------------------------------------------------ history analytics


def frame_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return hist.frame_summary(history_rows(spark, base_dir))


def market_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    return hist.market_spread(history_rows(spark, base_dir))


def latest_market_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    return hist.latest_market_prices(history_rows(spark, base_dir))


def top_markets_by_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    return hist.top_markets_by_volume(history_rows(spark, base_dir))


def price_change(spark: SparkSession, base_dir: str) -> DataFrame:
    return hist.price_change(history_rows(spark, base_dir))


def market_candles(spark: SparkSession, base_dir: str) -> DataFrame:
    return hist.market_candles(history_rows(spark, base_dir))


def rolling_avg_price(spark: SparkSession, base_dir: str) -> DataFrame:
    return hist.rolling_avg_price(history_rows(spark, base_dir))


def price_spikes(spark: SparkSession, base_dir: str) -> DataFrame:
    return hist.price_spikes(history_rows(spark, base_dir))


def station_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    return hist.station_concentration(history_rows(spark, base_dir))


def cross_region_arbitrage(spark: SparkSession, base_dir: str) -> DataFrame:
    return hist.cross_region_arbitrage(hist.latest_market_prices(history_rows(spark, base_dir)))


def price_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """General price level per region and item category, chained from frame to frame."""
    return hist.price_index(history_rows(spark, base_dir), src.item_types(spark, base_dir))


# ------------------------------------------------------------------ book reports


def region_book_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return bookops.region_book_summary(book_rows(spark, base_dir))


def station_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return bookops.station_activity(book_rows(spark, base_dir), src.stations(spark, base_dir))


def market_depth(spark: SparkSession, base_dir: str) -> DataFrame:
    return bookops.market_depth(book_rows(spark, base_dir))


def haul_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """What to buy where and sell where for the greatest total profit per item type."""
    return bookops.haul_plan(book_rows(spark, base_dir), src.item_types(spark, base_dir))


def depth_near_best(spark: SparkSession, base_dir: str) -> DataFrame:
    return bookops.depth_near_best(book_rows(spark, base_dir))


def expired_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Book rows already past their expiry at the latest valid frame."""
    replay = replay_archive(spark, base_dir)
    validity = replay.validity()
    frames = [c[2] for c in replay._meta.cycles if validity[c[0]][0]]
    if not frames:
        return bookops.expired_orders(replay.book(), F.lit(None).cast("long")).limit(0)
    return bookops.expired_orders(replay.book(), F.lit(max(frames)))


# ------------------------------------------------------------------ consecutive snapshots


def neighbours(replay: ArchiveReplay) -> DataFrame:
    """Each valid cycle with the valid cycles before and after it in its scanner's series."""
    w = Window.partitionBy("scanner_id").orderBy("frame_ts", "cycle_id")
    found = replay.valid_table().select(
        "cycle_id", F.lag("cycle_id").over(w).alias("prev_cycle_id"), F.lead("cycle_id").over(w).alias("next_cycle_id")
    )
    return small(found, replay.n_cycles)


def new_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    replay = replay_archive(spark, base_dir)
    return snaps.new_orders(replay.valid_rows(), neighbours(replay), replay.polled)


def vanished_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    replay = replay_archive(spark, base_dir)
    return snaps.vanished_orders(replay.valid_rows(), neighbours(replay), replay.polled)


def traded_volume_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    replay = replay_archive(spark, base_dir)
    return snaps.traded_volume_estimate(replay.valid_rows(), neighbours(replay))


def price_modifications(spark: SparkSession, base_dir: str) -> DataFrame:
    replay = replay_archive(spark, base_dir)
    return snaps.price_modifications(replay.valid_rows(), neighbours(replay))


def order_lifecycle(spark: SparkSession, base_dir: str) -> DataFrame:
    replay = replay_archive(spark, base_dir)
    return snaps.order_lifecycle(replay.valid_rows(), neighbours(replay).where("next_cycle_id is null"))


def order_survival(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of orders still open after each further snapshot, per item category and side."""
    replay = replay_archive(spark, base_dir)
    w = Window.partitionBy("region_id").orderBy("seq")
    polls = replay.polled.join(replay.valid_table(), "cycle_id").select(
        "region_id", "cycle_id", "seq", F.row_number().over(w).alias("poll_no")
    )
    return snaps.order_survival(replay.valid_rows(), polls, src.item_types(spark, base_dir))


# ------------------------------------------------------------------ quality and catalogues


def archive_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.archive_quality_report(
        src.order_snapshots(spark, base_dir), src.item_types(spark, base_dir), src.stations(spark, base_dir)
    )


def unknown_references(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.unknown_references(
        src.order_snapshots(spark, base_dir), src.item_types(spark, base_dir), src.stations(spark, base_dir)
    )


def category_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.category_volume(_valid_rows(spark, base_dir), src.item_types(spark, base_dir))


def price_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.price_outliers(_valid_rows(spark, base_dir))


# ------------------------------------------------------------------ sketches


def approx_distinct_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_distinct_orders(src.order_snapshots(spark, base_dir))


def approx_markets_per_cycle(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_markets_per_cycle(src.order_snapshots(spark, base_dir))


def approx_heavy_types(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_heavy_types(src.order_snapshots(spark, base_dir))


def approx_price_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_price_quantiles(_valid_rows(spark, base_dir))
