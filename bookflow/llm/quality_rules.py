"""Quality rules whose thresholds adapt to each language and source.

Fixed cutoffs reject whole sources that merely write differently. Here every
measure gets an upper bound from its own distribution: the third quartile plus a
multiple of the interquartile range. Quartiles come from KLL sketches per language
and source. Sketches merge, so the bounds of a whole language and of the whole table
come from the same ones. A group's bounds lean towards those of its language, and these
towards the table's, the more so the fewer documents it has. The bounds are joined to
the documents, which pass if no measure exceeds its bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookflow.llm.text import BLANKS, small_enough, words
from bookflow.session import cut_lineage

#: Measure -> least interquartile range. It keeps ordinary variation inside the
#: bounds where nearly all documents of a group share one value.
MEASURES = {"symbols_per_word": 0.05, "duplicate_lines": 0.1, "repeated_words": 0.15, "capitals": 0.05, "word_length": 0.4}
FENCE = 3.0
#: How many documents of a group weigh as much as the bounds of the group above it.
PRIOR = 20


def repeated_word_count(windows: Column) -> Column:
    """Words inside windows of three that occur twice or more.

    ``windows`` holds (hash, position) sorted by hash, so equal windows are
    neighbours. Sorted again by position, each repeated window adds the words that
    the next one doesn't cover.
    """
    same = lambda x, y: x["h"] == y["h"]
    repeats = F.filter(windows, lambda x, i: same(x, F.get(windows, i - 1)) | same(x, F.get(windows, i + 1)))
    return F.aggregate(
        F.sort_array(F.transform(repeats, lambda x: x["i"])),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).alias("last")),
        lambda acc, i: F.struct((acc["n"] + F.least(F.lit(3), i - acc["last"])).alias("n"), i.alias("last")),
        lambda acc: acc["n"],
    )


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and the ratios in ``MEASURES``.

    Null, empty and blank texts have no words and measure 0 throughout. Texts are measured
    whole, however long.
    """
    col = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(col, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    split = docs.withColumns({"words_": words(col), "lines_": lines})
    starts = F.when(F.size("words_") >= 3, F.sequence(F.lit(0), F.size("words_") - 3)).otherwise(F.array().cast("array<int>"))
    word = lambda i: F.get(F.col("words_"), i)
    windows = F.sort_array(F.transform(starts, lambda i: F.struct(F.xxhash64(word(i), word(i + 1), word(i + 2)).alias("h"), i.alias("i"))))
    counted = split.withColumns(
        {
            "windows_": windows,
            "n_words": F.size("words_").cast("long"),
            "word_chars": F.length(F.array_join("words_", "")).cast("long"),
            "n_symbols": (F.length(col) - F.length(F.regexp_replace(col, "[#*$%&|<>]", ""))).cast("long"),
            "capitals_": (F.length(col) - F.length(F.regexp_replace(col, "[A-Z]", ""))).cast("long"),
            "n_lines_": F.size("lines_"),
            "n_dup_lines": (F.size("lines_") - F.size(F.array_distinct("lines_"))).cast("long"),
        }
    )
    repeats = counted.withColumn("n_repeat_words", repeated_word_count(F.col("windows_")))
    share = lambda a, b: F.col(a) / F.greatest(F.col(b), F.lit(1))
    ratios = {
        "symbols_per_word": share("n_symbols", "n_words"),
        "duplicate_lines": share("n_dup_lines", "n_lines_"),
        "repeated_words": share("n_repeat_words", "n_words"),
        "capitals": share("capitals_", "word_chars"),
        "word_length": share("word_chars", "n_words"),
    }
    return repeats.withColumns(ratios).drop("words_", "lines_", "windows_", "capitals_", "n_lines_")


def quartile_sketches(measured: DataFrame) -> DataFrame:
    """One row of mergeable KLL sketches per (lang, source)."""
    return cut_lineage(measured.groupBy("lang", "source").agg(F.count("*").alias("n"), *(F.kll_sketch_agg_double(m).alias(m) for m in MEASURES)))


def merge_sketches(sketches: DataFrame, *keys: str) -> DataFrame:
    """Merge sketches to coarser groups, or sketches of one group from several runs."""
    return sketches.groupBy(*keys).agg(F.sum("n").alias("n"), *(F.kll_merge_agg_double(m).alias(m) for m in MEASURES))


def upper_bounds(sketches: DataFrame) -> DataFrame:
    """Per (lang, source) the upper bound of each measure, as columns max_<measure>."""

    def bounds(level: DataFrame, *keys: str) -> DataFrame:
        quartile = lambda m, q: F.kll_sketch_get_quantile_double(m, F.lit(q))
        fence = lambda m, least: quartile(m, 0.75) + FENCE * F.greatest(quartile(m, 0.75) - quartile(m, 0.25), F.lit(least))
        return level.select(*keys, "n", F.struct(*(fence(m, least).alias(m) for m, least in MEASURES.items())).alias("bounds"))

    own = bounds(sketches, "lang", "source").alias("own")
    by_lang = bounds(merge_sketches(sketches, "lang"), "lang").alias("lang")
    overall = bounds(merge_sketches(sketches).where("n > 0")).first()
    joined = own.join(by_lang, F.col("own.lang").eqNullSafe(F.col("lang.lang")))

    def leaning(level: str, m: str, above: Column) -> Column:
        return (F.col(f"{level}.n") * F.col(f"{level}.bounds.{m}") + PRIOR * above) / (F.col(f"{level}.n") + PRIOR)

    best = {m: leaning("own", m, leaning("lang", m, F.lit(overall["bounds"][m] if overall else None).cast("double"))) for m in MEASURES}
    limits = joined.select(F.col("own.lang").alias("lang"), F.col("own.source").alias("source"), *(x.alias(f"max_{m}") for m, x in best.items()))
    return cut_lineage(limits)


def judge(measured: DataFrame, bounds: DataFrame) -> DataFrame:
    """Add base_failed and kept to measured documents.

    ``base_failed``: under 50 words, or over half of the words in repeated windows.
    ``kept``: not failed, and no measure above its bound. Null languages and sources
    form groups of their own; repeated rows are judged alike; empty tables stay empty.
    """
    limits = bounds.select(F.col("lang").alias("lang_"), F.col("source").alias("source_"), *(f"max_{m}" for m in MEASURES))
    joined = measured.drop(*limits.columns).join(small_enough(limits), F.col("lang").eqNullSafe(F.col("lang_")) & F.col("source").eqNullSafe(F.col("source_")), "left")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    # One sum over measures and bounds: a filter on it can't be split and computed again from the text.
    broken = failed.cast("int")
    for m in MEASURES:
        broken += F.coalesce(F.col(m) > F.col(f"max_{m}"), F.lit(False)).cast("int")
    return joined.withColumns({"base_failed": failed, "kept": broken == 0}).drop("lang_", "source_", *(f"max_{m}" for m in MEASURES))
