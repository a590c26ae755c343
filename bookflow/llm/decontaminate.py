"""Find benchmark passages in training text with suffix arrays.

Every batch of documents is a shard: its words form one array, whose suffixes are
sorted. All suffixes of the benchmark items are searched in it by bisection, which
yields the longest verbatim matches and where they are. The benchmark is broadcast in
parts of bounded size, one pass over the documents each; most fit into one. Documents
never leave their partition, and nothing is shuffled.

A suffix whose first words don't all occur in the benchmark can't match, so the
array leaves it out. This loses no match and keeps the array small.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookflow.llm.text import once, small_batches
from bookflow.session import cut_lineage

WINDOW = 10
#: About how much benchmark text is held in memory at a time; its index takes some forty times as much.
PART_BYTES = 16 << 20
#: Lower-cases A-Z and turns every other ASCII character but letters and digits into a space.
FOLD = bytes(ord(chr(c).lower()) if c >= 128 or chr(c) in string.ascii_letters + string.digits else 32 for c in range(128)) + bytes(range(128, 256))

MATCHES = "array<struct<item:string,start:int,words:int>>"


def item_words(text: bytes) -> list[bytes]:
    return text.translate(FOLD).split()


@dataclass
class Benchmark:
    """Word numbers, and the distinct windows of all items sorted by length with the items that hold them."""

    numbers: dict[bytes, int]
    windows: dict[int, tuple[np.ndarray, list[list[tuple[str, int]]]]]
    items: dict[str, np.ndarray]

    @classmethod
    def build(cls, items: list[tuple[str, bytes]]) -> Benchmark:
        numbers: dict[bytes, int] = {}
        coded, holders = {}, {}
        for row, (item, text) in enumerate(items):
            ids = np.array([numbers.setdefault(w, len(numbers) + 1) for w in item_words(text)], ">u4")
            if not len(ids):
                continue
            coded[f"{row}:{item}"] = ids
            n = min(WINDOW, len(ids))
            for at in range(len(ids) - n + 1):
                holders.setdefault(n, {}).setdefault(ids[at : at + n].tobytes(), []).append((f"{row}:{item}", at))
        windows = {n: (np.array(sorted(found), f"V{4 * n}"), [found[k] for k in sorted(found)]) for n, found in holders.items()}
        return cls(numbers, windows, coded)


def suffix_array(words: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the suffixes of at least ``depth`` known words, and their first words, sorted.

    ``words`` has 0 for words that no item has and between documents.
    """
    unknown = np.cumsum(words == 0)
    whole = np.flatnonzero(unknown[depth - 1 :] == np.concatenate([[0], unknown[:-depth]])) if len(words) >= depth else np.empty(0, np.int64)
    heads = np.ascontiguousarray(words[whole[:, None] + np.arange(depth)]).astype(">u4").view(f"S{4 * depth}")[:, 0] if len(whole) else np.empty(0, f"S{4 * depth}")
    order = np.argsort(heads, kind="stable")
    return whole[order], heads[order]


def search(bench: Benchmark, texts: list[bytes]) -> list[tuple[int, int, list[str], list[tuple[str, int, int]]]]:
    """Per text: words, words inside matches, items, and the longest matches (item, start, words)."""
    counts, coded = [], []
    for text in texts:
        words = item_words(text)
        counts.append(len(words))
        coded.append(np.fromiter((bench.numbers.get(w, 0) for w in words), np.uint32, len(words)))
        coded.append(np.zeros(1, np.uint32))
    shard = np.concatenate(coded) if coded else np.empty(0, np.uint32)
    begins = np.cumsum([0, *(n + 1 for n in counts)])[:-1]
    hit = np.zeros(len(shard) + 1, np.int64)
    matches: list[dict[tuple[str, int], list[tuple[int, int]]]] = [{} for _ in texts]
    for n, (keys, holders) in bench.windows.items():
        starts, heads = suffix_array(shard, n)
        if not len(starts):
            continue
        keys = keys.view(f"S{4 * n}")
        low, high = np.searchsorted(heads, keys, "left"), np.searchsorted(heads, keys, "right")
        for k in np.flatnonzero(low < high).tolist():
            at = starts[low[k] : high[k]]
            np.add.at(hit, at, 1)
            np.add.at(hit, at + n, -1)
            for start, row in zip(at.tolist(), (np.searchsorted(begins, at, "right") - 1).tolist(), strict=True):
                for item, offset in holders[k]:
                    # Matches that continue each other lie on one diagonal; the run of them is the longest match.
                    place = start - int(begins[row])
                    matches[row].setdefault((item, place - offset), []).append((place, n))
    inside = np.cumsum(hit[:-1]) > 0
    found = []
    for row, n in enumerate(counts):
        longest = []
        for (item, _), runs in matches[row].items():
            runs.sort()
            start, end = runs[0][0], runs[0][0] + runs[0][1]
            for place, size in runs[1:]:
                if place > end:
                    longest.append((item.partition(":")[2], start, end - start))
                    start = place
                end = place + size
            longest.append((item.partition(":")[2], start, end - start))
        found.append((n, int(inside[begins[row] : begins[row] + n].sum()), sorted({m[0] for m in longest}), sorted(longest)))
    return found


def words_inside(matches: Column) -> Column:
    """How many words lie inside any of the matches, which may overlap."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"].alias("start"), (m["start"] + m["words"]).alias("end"))))
    none = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("words"))
    longer = lambda seen, span: F.struct(F.greatest(seen["end"], span["end"]).alias("end"), (seen["words"] + F.greatest(F.lit(0), span["end"] - F.greatest(seen["end"], span["start"]))).alias("words"))
    return F.aggregate(spans, none, longer)["words"]


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", part_bytes: int = PART_BYTES) -> DataFrame:
    """Add n_words, n_hit, n_items, items_sha256, contaminated and matches to every document.

    A match is a run of ten or more words that an item has too, or a whole item of
    fewer words. ``benchmark`` has item_id and text. Null texts have no words and match
    nothing; items with a null id count under the empty name. Repeated items and
    documents are reported alike, and empty tables give empty or clean results. A benchmark
    of more than ``part_bytes`` is searched in parts, with the same result.
    """
    spark = docs.sparkSession
    small_batches(spark)
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text").where("text is not null").distinct()
    parts = 1 + (benchmark.agg(F.sum(F.octet_length("text")).alias("n")).first()["n"] or 0) // part_bytes

    def searched(part: int) -> Column:
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()
        shared = spark.sparkContext.broadcast(Benchmark.build([(r["item"], r["text"].encode("utf-8", "surrogatepass")) for r in rows]))

        @F.arrow_udf(f"n_words long, matches {MATCHES}")
        def search_texts(texts: pa.Array) -> pa.Array:
            found = search(shared.value, [x or b"" for x in texts.cast(pa.binary()).to_pylist()])
            kind = pa.struct([("n_words", pa.int64()), ("matches", pa.list_(pa.struct([("item", pa.string()), ("start", pa.int32()), ("words", pa.int32())])))])
            return pa.array([{"n_words": n, "matches": [dict(zip(("item", "start", "words"), m, strict=True)) for m in matches]} for n, _, _, matches in found], kind)

        return once(search_texts)(F.col(text))

    found = docs.withColumn("leak_", searched(0))
    for part in range(1, parts):
        # Each pass is finished before the next, so workers hold one part at a time.
        more = cut_lineage(found).withColumn("more_", searched(part))
        found = more.withColumn("leak_", F.struct("leak_.n_words", F.concat("leak_.matches", "more_.matches").alias("matches"))).drop("more_")
    found = found.withColumn("items_", F.array_sort(F.array_distinct("leak_.matches.item")))
    results = {
        "n_words": F.col("leak_.n_words"),
        "n_hit": words_inside(F.col("leak_.matches")),
        "n_items": F.size("items_").cast("long"),
        "items_sha256": F.sha2(F.array_join("items_", ","), 256),
        "contaminated": F.size("leak_.matches") > 0,
        "matches": F.array_sort("leak_.matches"),
    }
    return found.withColumns(results).drop("leak_", "items_")
