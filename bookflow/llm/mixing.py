"""Mix sources to target weights by weighted fair queueing.

Every source is a queue of shuffled documents. A document's virtual finish time
is its source's running word count, itself included, divided by the source's
target. Reading the documents of all queues in order of finish time gives each source
its share at every point of the mix. At time 1 every queue has had its target and the
total budget is spent, so the mix ends there.

A source whose target exceeds its size is queued again, up to ``max_repeats``
times. Where the next document of a queue would pass the target, shorter ones from
further behind fill the gap. Within a source the order is a hash of id and text, so the
mix is the same on every run. Running totals come from range totals and a window inside
each range: no window spans a whole source or the whole mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookflow.llm.text import small_enough, words
from bookflow.session import cut_lineage

#: Rows that one range of the ordered queue holds on average.
RANGE_ROWS = 50_000


def word_count(text: Column) -> Column:
    """The size of a document: its words; 0 for null."""
    return F.size(words(text)).cast("long")


def shuffle_key(doc_id: Column, text: Column) -> Column:
    """A document's place in its source's shuffled queue; exact copies under one id share it."""
    return F.xxhash64(doc_id, text)


def cycled_weights(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Weights dealt out in turn over the sources by code point, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).cast("double"))


def source_targets(weighted: DataFrame, budget_share: float = 1.0, max_repeats: int = 3) -> DataFrame:
    """Share a budget by weight; no target exceeds ``max_repeats`` times its source's size.

    ``weighted`` has source, source_size and weight. What capped sources can't use
    goes to the others by weight. In order of size per weight the capped sources
    come first, so one pass of running sums finds the level at which none is above.
    """
    cap = F.col("source_size") * F.lit(float(max_repeats))
    order = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward, everything = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing), Window.partitionBy()
    level = (F.sum("source_size").over(everything) * budget_share - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    levels = weighted.withColumns({"level": level, "cap": cap})
    free = F.when(F.col("cap") >= F.col("level") * F.col("weight"), F.struct(F.col("cap") / F.col("weight"), F.col("level")))
    shared = F.min(free).over(everything)["level"]
    return levels.withColumn("target", F.when(shared.isNull(), F.col("cap")).otherwise(F.least("cap", shared * F.col("weight")))).drop("level", "cap")


def add_running(items: DataFrame) -> DataFrame:
    """Add ``running``, the words of a source up to and including each document, and ``equal``, those of its key.

    ``items`` has source, size and key. Documents with one key stand at one place.
    """
    ranges = max(1, -(-items.count() // RANGE_ROWS))
    # A range of keys is a slice of the shuffled queue; doubles keep the order of the keys.
    ranged = items.withColumn("slice", F.floor((F.col("key") / F.lit(2.0**64) + 0.5) * ranges))
    slices = ranged.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    by_source = Window.partitionBy("source").orderBy("slice")
    offsets = slices.select("source", "slice", (F.sum("slice_size").over(by_source) - F.col("slice_size")).alias("offset"))
    left, right = ranged.alias("l"), offsets.alias("r")
    placed = left.join(right, F.col("l.source").eqNullSafe(F.col("r.source")) & (F.col("l.slice") == F.col("r.slice"))).select("l.*", "r.offset")
    in_slice = Window.partitionBy("source", "slice")
    running = F.col("offset") + F.sum("size").over(in_slice.orderBy("key"))
    equal = F.sum("size").over(Window.partitionBy("source", "slice", "key"))
    return placed.withColumns({"running": running, "equal": equal}).drop("slice", "offset")


def fill_gaps(queued: DataFrame, max_repeats: int) -> DataFrame:
    """Keys that fill up each source's last round: source, extra.

    ``queued`` has source, key, equal, running, rounds and ``rest``, what the last round may
    take. The gap is smaller than the document at which the queue stopped, so few documents
    fill it. The first ones of each power of two in size are tried, unread ones before others,
    and the longest that fit are taken. One more follows if the source then ends closer to
    its target, though above it. No document is read more than ``max_repeats`` times.
    """
    read = (F.col("running") <= F.col("rest")).cast("int")
    reached = F.sum(read * F.col("size"))
    gaps = queued.groupBy("source").agg((F.max("rest") - F.coalesce(reached, F.lit(0))).alias("gap"))
    known = small_enough(cut_lineage(gaps)).alias("g")
    able = queued.withColumn("read", read).where(F.col("rounds") + F.col("read") < max_repeats).where("size > 0").alias("q")
    near = able.join(known, F.col("q.source").eqNullSafe(F.col("g.source"))).where("equal < 2 * gap")
    fitting = near.select("q.source", "gap", "key", "equal", "read", F.floor(F.log2("equal")).alias("class")).distinct()
    place = F.row_number().over(Window.partitionBy("source", "class").orderBy("read", "key"))
    longest_first = F.sort_array(F.collect_list(F.struct("equal", "key")), asc=False)
    tried = fitting.withColumn("place", place).where("place <= 4").groupBy("source").agg(F.max("gap").alias("gap"), longest_first.alias("tried"))

    def take(state: Column, x: Column) -> Column:
        taken = F.struct((state["gap"] - x["equal"]).alias("gap"), F.array_append(state["keys"], x["key"]).alias("keys"))
        return F.when(x["equal"] <= state["gap"], taken).otherwise(state)

    filled = tried.withColumn("state", F.aggregate("tried", F.struct("gap", F.array().cast("array<long>").alias("keys")), take))
    left, keys = F.col("state.gap"), F.col("state.keys")
    closer = F.filter("tried", lambda x: ~F.array_contains(keys, x["key"]) & (x["equal"] > left) & (x["equal"] < 2 * left))
    last = F.slice(F.sort_array(closer), 1, 1)
    return filled.select("source", F.concat(keys, F.transform(last, lambda x: x["key"])).alias("extra"))


def plan_mix(items: DataFrame, weights: DataFrame | None = None, budget_share: float = 1.0, max_repeats: int = 3) -> DataFrame:
    """Per source its size, target and how far the mix reads it: of, source_size, target, rounds, last_key, extra.

    All documents of a source are taken ``rounds`` times, those up to ``last_key`` once more,
    and so are those in ``extra``. ``items`` has source, size, key, running and equal. ``weights``
    has source and weight; sources without a weight are left out. Without it weights 1, 2, 3
    are dealt out in turn.
    """
    sources = items.groupBy("source").agg(F.sum("size").alias("source_size"))
    if weights is None:
        weighted = cycled_weights(sources)
    else:
        given = weights.select(F.col("source").alias("of"), F.col("weight").cast("double").alias("weight"))
        weighted = sources.join(given, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    targets = cut_lineage(source_targets(weighted, budget_share, max_repeats))
    rounds = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)) + 1e-9)
    t = targets.select(F.col("source").alias("of"), "source_size", "target", rounds.alias("rounds"))
    t = cut_lineage(t.withColumn("rest", F.greatest(F.col("target") - F.col("rounds") * F.col("source_size"), F.lit(0.0))))
    queued = items.join(small_enough(t.select("of", "rounds", "rest")), F.col("source").eqNullSafe(F.col("of")))
    last = queued.where("running <= rest").groupBy("source").agg(F.max("key").alias("last_key")).alias("l")
    joined = t.join(last, F.col("of").eqNullSafe(F.col("l.source")), "left").join(fill_gaps(queued, max_repeats).alias("e"), F.col("of").eqNullSafe(F.col("e.source")), "left")
    return cut_lineage(joined.select("of", "source_size", "target", "rounds", "last_key", "extra"))


def with_copies(items: DataFrame, plan: DataFrame) -> DataFrame:
    """Join the plan to documents with source, size and key, and add how often each is taken: ``copies``."""
    again = [F.col("key") <= F.col("last_key"), F.array_contains("extra", F.col("key"))]
    copies = F.col("rounds") + sum(F.coalesce(x, F.lit(False)).cast("int") for x in again)
    joined = items.join(small_enough(plan), F.col("source").eqNullSafe(F.col("of")), "left")
    return joined.withColumn("copies", F.when(F.col("size") == 0, 0).otherwise(F.coalesce(copies, F.lit(0))).cast("int"))


def queue_items(docs: DataFrame, *more: Column | str) -> DataFrame:
    """What the queues need of each document: source, size and key."""
    return docs.select("source", word_count(F.col("text")).alias("size"), shuffle_key(F.col("doc_id"), F.col("text")).alias("key"), *more)


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, budget_share: float = 1.0, max_repeats: int = 3) -> DataFrame:
    """Per document how often the mix takes it: doc_id, source, size, source_size, target, copies, taken, finish.

    Rows are sorted by ``finish``, the virtual finish time at which the mix first reads a
    document, or would read it. ``docs`` has doc_id, text and source; other columns are
    ignored. Null is a source of its own. Null, empty and blank texts have size 0 and are
    never taken. Texts count whole, however long. Repeated rows with one id and text stand at
    one place of the queue: they are taken or left together. An empty table gives an empty mix.
    """
    items = cut_lineage(add_running(cut_lineage(queue_items(docs, "doc_id"))))
    mixed = with_copies(items, plan_mix(items, weights, budget_share, max_repeats))
    target, taken = F.coalesce("target", F.lit(0.0)), (F.col("size") * F.col("copies")).cast("long")
    timed = mixed.select("doc_id", "source", "size", "source_size", target.alias("target"), "copies", taken.alias("taken"), F.try_divide("running", "target").alias("finish"), "key")
    return timed.repartitionByRange("finish", "key").sortWithinPartitions("finish", "key").drop("key")
