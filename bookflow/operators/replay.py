"""Cycle validity and order-book replay over the archived snapshots.

The book starts empty. Archived cycles are applied in order of ``frame_ts``
then ``cycle_id``. A valid cycle deletes every book row of the regions it
polled, including regions that returned nothing, and inserts its first-seen
rows. A cycle is invalid when a first-seen row lacks a required value
(``null_value``) or when a first-seen id is still held in the book under a
region the cycle did not poll (``key_clash``); an invalid cycle changes
nothing.

Validity is sequential: whether a cycle clashes depends on which earlier
cycles were applied. The job never replays the book row by row. Instead:

* A book row ``(cycle c, id x, region r)`` is removed only by the next valid
  cycle that polls ``r``. So the book is a function of the validity vector
  and the per-region poll history, which is metadata.
* Only ids seen under more than one region (or under a region missing from
  their cycle's list) can clash. Those candidate rows are extracted once and
  checkpointed.
* Validity is the fixed point of V -> F(V), where F(V)[c] depends only on
  V of earlier cycles. Each pass is one distributed window over the
  candidates, partitioned by ``order_id``; the driver only sees one flag per
  cycle. Starting from "valid unless null_value", pass k fixes at least the
  first k cycles, and in practice the loop ends after two or three passes.

From the validity vector every book state follows in one distributed job:
the final book, the book as of a time, the change feed and the per-region
size series.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from bookflow.operators.cycles import cycle_regions, with_apply_order
from bookflow.operators.dedup import ARRIVAL, FIRST_SEEN_COLUMNS, by_order_id, first_seen, order_tasks
from bookflow.operators.stats import MARKET
from bookflow.session import store_rows
from bookflow.sources.tables import BOOK_COLUMNS, ORDER_VALUE_COLUMNS

# Columns a first-seen row must carry for its cycle to be loadable.
REQUIRED_VALUES = ["type_id", "volume", "price", "issued_date", "duration"]

# A metadata table (cycles, cycle-region pairs) is broadcast only while it
# stays below this many rows; beyond it the join shuffles like any other.
BROADCAST_ROW_LIMIT = 2_000_000

# Stands for the stored book among the cycles: applied before all of them.
STORED = -1

VALIDITY_SCHEMA = StructType(
    [
        StructField("cycle_id", LongType(), False),
        StructField("valid", BooleanType(), False),
        StructField("reason", StringType(), True),
    ]
)


def small(df: DataFrame, rows: int) -> DataFrame:
    """Broadcast ``df`` when its row count, known from metadata, is below the limit."""
    return F.broadcast(df) if rows <= BROADCAST_ROW_LIMIT else df


def to_book(rows: DataFrame, *keys: str) -> DataFrame:
    """Book layout of first-seen rows: ``id`` for ``order_id``, NULL buy read as sell.

    ``keys`` are columns of ``rows`` to keep besides.
    """
    return rows.select(
        *keys,
        "type_id",
        "region_id",
        "station_id",
        F.col("order_id").alias("id"),
        "volume_entered",
        "volume",
        "min_volume",
        F.coalesce("buy", F.lit(False)).alias("buy"),
        "price",
        "issued_date",
        "duration",
    )


@dataclass
class _Meta:
    cycles: list[tuple]  # (cycle_id, seq, frame_ts, scanner_id)
    regions: int


class ArchiveReplay:
    """Validity and book states for a series of cycles.

    ``snapshots`` are raw fetched rows; ``first_seen_rows`` are rows that the caller already
    deduplicated (those of landed pages). Either or both may be given. ``stored_as`` picks the
    manifests, None takes all. ``prechecked`` names landed cycles that broke a page or item rule.
    ``held`` is the stored book that the cycles are applied to; without it the book starts empty.
    ``by_order`` tells that ``snapshots`` are stored by order id, so that they aren't shuffled.
    """

    def __init__(
        self,
        cycles: DataFrame,
        snapshots: DataFrame | None = None,
        first_seen_rows: DataFrame | None = None,
        stored_as: str | None = "rows",
        prechecked: dict[int, str] | None = None,
        held: DataFrame | None = None,
        by_order: bool = False,
    ):
        self.spark: SparkSession = cycles.sparkSession
        self._by_order = by_order
        self._tasks: int | None = None
        self.snapshots = snapshots
        self.deduplicated = first_seen_rows
        self.prechecked = prechecked or {}
        self.held = held
        arc = with_apply_order(cycles if stored_as is None else cycles.where(F.col("stored_as") == stored_as))
        meta_rows = arc.select("cycle_id", "seq", "frame_ts", "scanner_id", "stored_as").orderBy("seq").collect()
        self._order = [(r.cycle_id, r.seq, r.frame_ts, r.scanner_id) for r in meta_rows]
        self._archived = {r.cycle_id for r in meta_rows if r.stored_as == "rows"}
        self.archive = arc.select("cycle_id", "seq", "frame_ts", "scanner_id", "regions")
        self.polled = cycle_regions(arc)
        n_regions = self.polled.select("region_id").distinct().count() if self._order else 0
        self._meta = _Meta(self._order, n_regions)
        self._validity: dict[int, tuple[bool, str | None]] | None = None
        self._clashes: DataFrame | None = None
        self._stray: set[int] = set()

    # ----------------------------------------------------------- metadata
    @property
    def n_cycles(self) -> int:
        return len(self._meta.cycles)

    def _cycle_table(self) -> DataFrame:
        return small(self.archive.select("cycle_id", "seq", "frame_ts", "scanner_id"), self.n_cycles)

    def _pairs_bound(self) -> int:
        return self.n_cycles * max(self._meta.regions, 1)

    def _validity_df(self, validity: dict[int, bool]) -> DataFrame:
        rows = [(cid, bool(v)) for cid, v in validity.items()]
        schema = "cycle_id long, valid boolean"
        return small(self.spark.createDataFrame(rows, schema), len(rows))

    # ----------------------------------------------------------- validity
    def _place(self, rows: DataFrame) -> DataFrame:
        """Rows of ``snapshots`` with those of an order id together."""
        if self._by_order:
            return rows
        self._tasks = self._tasks or order_tasks(self.snapshots)
        return by_order_id(rows, self._tasks)

    def _rows_of(self, cycles: DataFrame) -> DataFrame:
        """First-seen rows of some cycles with the columns of ``cycles``; no other cycle is shuffled."""
        parts = []
        if self.snapshots is not None:
            wanted = self.snapshots.join(cycles.select("cycle_id"), "cycle_id", "left_semi")
            parts.append(first_seen(self._place(wanted)))
        if self.deduplicated is not None:
            parts.append(self.deduplicated.select(*FIRST_SEEN_COLUMNS))
        return reduce(DataFrame.unionByName, parts).join(cycles, "cycle_id")

    def _keys(self) -> DataFrame:
        """Order id, place and ``missing`` flag of every first-seen row, and of the stored book."""
        missing = reduce(or_, [F.col(c).isNull() for c in REQUIRED_VALUES]).alias("missing")
        columns = ["cycle_id", "order_id", "region_id", *ARRIVAL]
        parts = []
        if self.snapshots is not None:
            cycles = self._cycle_table().select("cycle_id")
            narrow = self.snapshots.join(cycles, "cycle_id", "left_semi").select(*columns, missing)
            parts.append(first_seen(self._place(narrow), [*columns, "missing"]))
        if self.deduplicated is not None:
            parts.append(self.deduplicated.select(*columns, missing))
        listed = small(self.polled.select("cycle_id", "region_id", F.lit(True).alias("_listed")), self._pairs_bound())
        keys = (
            reduce(DataFrame.unionByName, parts)
            .join(self._cycle_table().select("cycle_id", "seq"), "cycle_id")
            .join(listed, ["cycle_id", "region_id"], "left")
            .select("cycle_id", "seq", "order_id", "region_id", "missing", F.coalesce("_listed", F.lit(False)).alias("in_list"))
        )
        if self.held is None:
            return keys
        stored = self.held.select(
            F.lit(STORED).cast("long").alias("cycle_id"),
            F.lit(0).cast("long").alias("seq"),
            F.col("id").alias("order_id"),
            "region_id",
            F.lit(False).alias("missing"),
            F.lit(True).alias("in_list"),
        )
        return keys.unionByName(stored)

    def _prepare(self) -> tuple[set[int], DataFrame]:
        """One pass over the keys: cycles with missing values, and ids that may clash."""
        id_w = Window.partitionBy("order_id")
        moves = F.min("region_id").over(id_w) != F.max("region_id").over(id_w)
        mobile = F.coalesce(moves | ~F.min("in_list").over(id_w), F.lit(False))
        found = store_rows(self._keys().withColumn("mobile", mobile).where("mobile or missing"))
        flags = found.select("cycle_id", "missing", (F.col("mobile") & ~F.col("in_list")).alias("stray")).where("missing or stray").distinct().collect()
        null_cycles = {r.cycle_id for r in flags if r.missing}
        self._stray = {r.cycle_id for r in flags if r.stray}
        # Dealt by count: rows this narrow would otherwise be packed into a few large tasks.
        cand = by_order_id(found.where("mobile").select("order_id", "cycle_id", "seq", "region_id"), order_tasks(found))
        return null_cycles, cand

    def _clash_rows(self, cand: DataFrame, validity: dict[int, bool]) -> DataFrame:
        """Candidate rows whose id the book holds under a region the cycle did not poll."""
        vdf = self._validity_df({**validity, STORED: True})
        w = Window.partitionBy("order_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
        prev = F.last(F.when(F.col("valid"), F.struct("seq", "region_id")), ignorenulls=True).over(w)
        held = (
            cand.join(vdf, "cycle_id")
            .withColumn("_prev", prev)
            .where(F.col("_prev").isNotNull())
            .select(
                "cycle_id",
                "order_id",
                "seq",
                "region_id",
                F.col("_prev.region_id").alias("held_region_id"),
                F.col("_prev.seq").alias("held_seq"),
            )
        )
        polled = small(
            self.polled.select("cycle_id", F.col("region_id").alias("held_region_id")), self._pairs_bound()
        )
        held = held.join(polled, ["cycle_id", "held_region_id"], "left_anti")
        # The held row survives until the next valid cycle that polls its region.
        polls = self._valid_polls(vdf)
        queries = held.select(F.col("held_region_id").alias("region_id"), F.col("held_seq").alias("after_seq")).distinct()
        nxt = next_poll(polls, queries)
        nxt = small(nxt.withColumnRenamed("region_id", "held_region_id").withColumnRenamed("after_seq", "held_seq"), self._pairs_bound())
        return held.join(nxt, ["held_region_id", "held_seq"], "left").where(
            F.col("next_poll_seq").isNull() | (F.col("next_poll_seq") > F.col("seq"))
        )

    def _valid_polls(self, vdf: DataFrame) -> DataFrame:
        """(region_id, seq) of every valid cycle and region it polled."""
        cyc = self._cycle_table().select("cycle_id", "seq")
        return (
            self.polled.select("cycle_id", "region_id")
            .join(cyc, "cycle_id")
            .join(vdf.where(F.col("valid")).select("cycle_id"), "cycle_id", "left_semi")
            .select("region_id", "seq")
        )

    def validity(self) -> dict[int, tuple[bool, str | None]]:
        """cycle_id -> (valid, reason), reason being the first rule broken."""
        if self._validity is not None:
            return self._validity
        ids = [c[0] for c in self._meta.cycles]
        if not ids:
            self._validity = {}
            self._clashes = None
            return self._validity
        null_cycles, cand = self._prepare()
        # Landed cycles were checked for missing values as they were decoded.
        reasons = {cid: "null_value" for cid in null_cycles & self._archived} | self.prechecked
        current = {cid: cid not in reasons for cid in ids}
        clashes = None
        for _ in range(len(ids) + 1):
            clashes = self._clash_rows(cand, current)
            clashing = {r.cycle_id for r in clashes.select("cycle_id").distinct().collect()}
            updated = {cid: (cid not in reasons and cid not in clashing) for cid in ids}
            if updated == current:
                break
            current = updated
        self._clashes = clashes
        result = {}
        for cid in ids:
            if cid in reasons:
                result[cid] = (False, reasons[cid])
            elif not current[cid]:
                result[cid] = (False, "key_clash")
            else:
                result[cid] = (True, None)
        self._validity = result
        return result

    def valid_cycles(self) -> DataFrame:
        rows = [(cid, v, reason) for cid, (v, reason) in self.validity().items()]
        return self.spark.createDataFrame(rows, VALIDITY_SCHEMA)

    def id_conflicts(self) -> DataFrame:
        self.validity()
        if self._clashes is None:
            return self.spark.createDataFrame([], "cycle_id long, order_id string, region_id long, held_region_id long")
        return self._clashes.select("cycle_id", "order_id", "region_id", "held_region_id")

    def _valid_flags(self) -> DataFrame:
        return self._validity_df({cid: v for cid, (v, _) in self.validity().items()})

    # ----------------------------------------------------------- book states
    def valid_table(self) -> DataFrame:
        """Valid cycles with seq, frame_ts and scanner_id."""
        valid = self._valid_flags().where("valid").select("cycle_id")
        return small(self._cycle_table().join(valid, "cycle_id", "left_semi"), self.n_cycles)

    def valid_rows(self) -> DataFrame:
        """First-seen rows of valid cycles with seq, frame_ts and scanner_id."""
        return self._rows_of(self.valid_table())

    def market_rows(self) -> DataFrame:
        """``valid_rows`` with those of a cycle's market together, in tasks of bounded size.

        Rows lie by order id, where hardly any two of a task share a market. So sums per market
        are made after this shuffle of plain rows; partial sums would be many and much wider.
        """
        rows = self.valid_rows()
        return rows.repartition(self._tasks, "cycle_id", *MARKET) if self._tasks else rows

    def _lifetimes(self) -> DataFrame:
        """Valid rows with ``killer_seq``: the seq of the valid cycle that removes them."""
        polls = self._valid_polls(self._valid_flags())
        every_seq = F.sequence(F.lit(1), F.lit(max(self.n_cycles, 1))).cast("array<long>")
        queries = polls.select("region_id").distinct().select("region_id", F.explode(every_seq).alias("after_seq"))
        ends = next_poll(polls, queries).select("region_id", F.col("after_seq").alias("seq"), F.col("next_poll_seq").alias("killer_seq"))
        return self.valid_rows().join(small(ends, self._pairs_bound()), ["region_id", "seq"], "left")

    def book(self, as_of: int | None = None) -> DataFrame:
        """The book after the last cycle (or the last cycle stamped at or before ``as_of``).

        A row is in the book unless a later valid cycle polled its region, so only cycles that
        were the last to poll some region are read.
        """
        validity = self.validity()
        applied = {seq: cid for cid, seq, frame_ts, _ in self._order if validity[cid][0] and (as_of is None or frame_ts <= as_of)}
        last_seq = max(applied, default=0)
        polls = self._valid_polls(self._valid_flags()).where(F.col("seq") <= last_seq)
        last = [(r.region_id, r.seq) for r in polls.groupBy("region_id").agg(F.max("seq").alias("seq")).collect()]
        alive = {applied[seq] for _, seq in last} | (self._stray & set(applied.values()))
        cycles = self._cycle_table().join(small(self.spark.createDataFrame([(c,) for c in alive], "cycle_id long"), len(alive)), "cycle_id", "left_semi")
        last_poll = small(self.spark.createDataFrame(last, "region_id long, last_poll long"), len(last))
        rows = self._rows_of(small(cycles, self.n_cycles)).join(last_poll, "region_id", "left")
        return to_book(rows.where("last_poll is null or seq >= last_poll"))

    def last_position(self) -> tuple[int, int] | None:
        """``(frame_ts, cycle_id)`` of the last cycle, valid or not."""
        return (self._order[-1][2], self._order[-1][0]) if self._order else None

    def replaced_regions(self) -> DataFrame:
        """Regions that a valid cycle polled."""
        return self._valid_polls(self._valid_flags()).select("region_id").distinct()

    def book_changes(self) -> DataFrame:
        """Per valid cycle, every id inserted, deleted or updated by its replacement.

        The stays of one id in the book never overlap. So each row only looks at the stay before
        it (updated, or inserted anew?) and the one after it (updated, or deleted?).
        """
        stays = self._lifetimes().withColumn("buy", F.coalesce("buy", F.lit(False)))
        w = Window.partitionBy("order_id").orderBy("seq")
        values = ["region_id", *ORDER_VALUE_COLUMNS]
        before = F.lag(F.struct("killer_seq", *values)).over(w)
        stays = stays.withColumn("_before", before).withColumn("_next_seq", F.lead("seq").over(w))
        born = F.when(~F.col("_before.killer_seq").eqNullSafe(F.col("seq")), "insert").when(differs("_before", values), "update")
        died = F.when(F.col("killer_seq").isNotNull() & ~F.col("_next_seq").eqNullSafe(F.col("killer_seq")), "delete")
        events = F.array(
            F.struct(F.col("seq").alias("seq"), born.alias("change")), F.struct(F.col("killer_seq").alias("seq"), died.alias("change"))
        )
        shown = ["region_id", "type_id", "volume", "price"]
        changes = stays.select(F.col("order_id").alias("id"), *shown, F.inline(events)).where("change is not null")
        return changes.join(self._cycle_table().select("cycle_id", "seq"), "seq").select("cycle_id", "id", "change", *shown)

    def versions(self) -> DataFrame:
        """One row per id and longest time that the book shows it with the same values.

        Times are frame times; what a later cycle of the same frame time replaces never shows.
        ``valid_to`` is NULL for what the book still holds.
        """
        ends = self._cycle_table().select(F.col("seq").alias("killer_seq"), F.col("frame_ts").alias("valid_to"))
        stays = (
            self._lifetimes()
            .join(ends, "killer_seq", "left")
            .withColumn("buy", F.coalesce("buy", F.lit(False)))
            .where("valid_to is null or valid_to > frame_ts")
        )
        w = Window.partitionBy("order_id").orderBy("frame_ts")
        values = ["region_id", *ORDER_VALUE_COLUMNS]
        before = F.lag(F.struct("valid_to", *values)).over(w)
        fresh = ~F.col("_before.valid_to").eqNullSafe(F.col("frame_ts")) | differs("_before", values)
        runs = stays.withColumn("_before", before).withColumn("_run", F.count_if(fresh).over(w))
        found = runs.groupBy("order_id", "_run").agg(
            *[F.first(c).alias(c) for c in values],
            F.min("frame_ts").alias("valid_from"),
            F.max_by("valid_to", "frame_ts").alias("valid_to"),
        )
        return found.withColumnRenamed("order_id", "id").select(*BOOK_COLUMNS, "valid_from", "valid_to")

    def book_size_series(self) -> DataFrame:
        """Orders and volume per region held in the book after each valid cycle."""
        validity = self.validity()
        valid_order = [c for c in self._meta.cycles if validity[c[0]][0]]
        index = [(cid, seq, frame_ts, k) for k, (cid, seq, frame_ts, _) in enumerate(valid_order)]
        idx = small(
            self.spark.createDataFrame(index, "cycle_id long, seq long, frame_ts long, k int"), len(index)
        )
        life = self._lifetimes()
        groups = life.groupBy("region_id", "seq", "killer_seq").agg(
            F.count("*").alias("orders"),
            F.sum(F.when(F.coalesce("buy", F.lit(False)), F.col("volume").cast("long"))).alias("buy_volume"),
            F.sum(F.when(~F.coalesce("buy", F.lit(False)), F.col("volume").cast("long"))).alias("sell_volume"),
        )
        born = idx.select(F.col("seq"), F.col("k").alias("k_from"))
        died = idx.select(F.col("seq").alias("killer_seq"), F.col("k").alias("k_to"))
        n_valid = len(index)
        spans = groups.join(born, "seq").join(died, "killer_seq", "left").withColumn(
            "k", F.explode(F.sequence(F.col("k_from"), F.coalesce(F.col("k_to"), F.lit(n_valid)) - 1))
        )
        per_cycle = spans.groupBy("k", "region_id").agg(
            F.sum("orders").alias("orders"),
            F.coalesce(F.sum("buy_volume"), F.lit(0)).alias("buy_volume"),
            F.coalesce(F.sum("sell_volume"), F.lit(0)).alias("sell_volume"),
        )
        return per_cycle.join(idx, "k").select(
            "cycle_id",
            "frame_ts",
            "region_id",
            F.col("orders").cast("long"),
            F.col("buy_volume").cast("long"),
            F.col("sell_volume").cast("long"),
        )


def clashes_with(book: DataFrame, rows: DataFrame, regions: list[int]) -> DataFrame:
    """First-seen rows of one cycle whose id the book holds under a region that the cycle did not poll.

    For a single cycle that is newer than the book this is all that :class:`ArchiveReplay` looks for.
    """
    polled = F.coalesce(F.col("region_id").isin(regions), F.lit(False))
    held = book.where(~polled).select(F.col("id").alias("held_id"))
    return rows.join(held, F.col("order_id").eqNullSafe(F.col("held_id")), "left_semi")


def differs(other: str, columns: list[str]) -> Column:
    """Whether any column differs from the same field of the struct ``other``; NULLs are equal."""
    return reduce(or_, [~F.col(c).eqNullSafe(F.col(f"{other}.{c}")) for c in columns])


def next_poll(polls: DataFrame, queries: DataFrame) -> DataFrame:
    """For each query ``(region_id, after_seq)`` the first poll seq strictly after it.

    An as-of lookup without pairing rows: queries and polls are unioned and a
    window per region finds the next poll at or after each query row.
    ``next_poll_seq`` is NULL when the region is never polled again.
    """
    p = polls.select("region_id", F.col("seq").alias("s"), F.lit(0).alias("kind"))
    q = queries.select("region_id", F.col("after_seq").alias("s"), F.lit(1).alias("kind"))
    w = Window.partitionBy("region_id").orderBy("s", "kind").rowsBetween(1, Window.unboundedFollowing)
    nxt = F.first(F.when(F.col("kind") == 0, F.col("s")), ignorenulls=True).over(w)
    return (
        p.unionByName(q)
        .withColumn("next_poll_seq", nxt)
        .where(F.col("kind") == 1)
        .select("region_id", F.col("s").alias("after_seq"), "next_poll_seq")
    )
