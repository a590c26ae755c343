"""Near-duplicate detection with SimHash fingerprints.

Fingerprints within ``max_bits`` differing bits are linked. A 64-bit fingerprint is
split into blocks, two more than the bits that may differ: by the pigeonhole
principle a close pair agrees on at least two whole blocks. Fingerprints are joined
on each pair of blocks, and the Hamming distance is verified.

Large groups of near copies crowd single blocks. Joining them would make every pair,
so a crowded block links its members another exact way: two fingerprints differ in
at most two bits if, and only if, flipping at most one bit of each can make them
equal. Members are grouped by their one-bit neighbours, and each group is linked to
its smallest member.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookflow.llm.components import connected_components
from bookflow.llm.text import small_batches
from bookflow.session import cut_lineage

SEED = 42
MAX_BITS = 2
BLOCKS = 4
WIDTH = 64 // BLOCKS
#: Members of a block that are compared pair by pair; larger blocks use one-bit neighbours.
CROWDED = 24


def fingerprints(texts: list[bytes], shingle_words: int) -> np.ndarray:
    """The SimHash of each text over its shingles of lower-cased words, repeats included."""
    hashes: list[int] = []
    prints = np.zeros(len(texts), np.uint64)
    owners, starts = [], []

    def flush() -> None:
        if not owners:
            return
        bits = np.unpackbits(np.array(hashes, np.uint64).view(np.uint8).reshape(-1, 8), axis=1)
        ones = np.add.reduceat(bits, starts, axis=0, dtype=np.int64)
        sizes = np.diff([*starts, len(hashes)])
        # A text may come in several parts; its counts are added up before the vote.
        rows, where = np.unique(owners, return_inverse=True)
        total, size = np.zeros((len(rows), 64), np.int64), np.zeros(len(rows), np.int64)
        np.add.at(total, where, ones)
        np.add.at(size, where, sizes)
        prints[rows] = np.packbits(2 * total > size[:, None], axis=1).view(np.uint64)[:, 0]
        hashes.clear(), owners.clear(), starts.clear()

    for row, text in enumerate(texts):
        words = text.lower().split()
        if not words:
            continue
        owners.append(row)
        starts.append(len(hashes))
        if len(words) <= shingle_words:
            hashes.append(xxhash.xxh64_intdigest(b" ".join(words), SEED))
        else:
            shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words)), strict=False))
            hashes += [xxhash.xxh64_intdigest(s, SEED) for s in shingles]
        if len(hashes) > 200_000:
            flush()
    flush()
    return prints


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """The SimHash of a text as a signed 64-bit number; 0 for null or no words."""

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array(fingerprints([x or b"" for x in texts.cast(pa.binary()).to_pylist()], shingle_words).view(np.int64))

    return hashed(text)


def close_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``fp`` within two bits of each other."""
    masks = [sum(((1 << WIDTH) - 1) << (WIDTH * k) for k in pair) for pair in combinations(range(BLOCKS), BLOCKS - MAX_BITS)]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    keys = F.posexplode(F.array(*(F.col("fp").bitwiseAND(F.lit(signed(m))) for m in masks)))
    blocks = prints.select("fp", keys.alias("mask", "block"))
    sizes = blocks.groupBy("mask", "block").count().where("count > 1")
    blocks = cut_lineage(blocks.join(sizes, ["mask", "block"]))
    few = blocks.where(F.col("count") <= CROWDED)
    left, right = few.select("mask", "block", F.col("fp").alias("a")), few.select("mask", "block", F.col("fp").alias("b"))
    pairs = left.join(right, ["mask", "block"]).where((F.col("a") > F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS)).select("a", "b")
    crowd = blocks.where(F.col("count") > CROWDED).select("fp").distinct()
    flips = F.array(F.lit(0).cast("long"), *(F.lit(signed(1 << k)) for k in range(64)))
    near = crowd.select("fp", F.explode(F.transform(flips, lambda bit: F.col("fp").bitwiseXOR(bit))).alias("near"))
    first = near.groupBy("near").agg(F.min("fp").alias("b"), F.count("*").alias("n")).where("n > 1")
    stars = near.join(first, "near").where("fp <> b").select(F.col("fp").alias("a"), "b")
    return pairs.union(stars).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Per document its SimHash and group: doc_id, text_hash, fp, component_fp, component_id.

    ``component_id`` is the smallest doc_id that links reach, the document itself
    included. Texts that are null or have no words share fingerprint 0, which links
    like any other. Rows may repeat, and one id may have several texts: every row is
    returned. A group in which all ids are null has a null component. ``component_fp``,
    the smallest fingerprint of the group, tells groups apart whatever their ids. An
    empty table gives an empty result.
    """
    small_batches(docs.sparkSession)
    printed = cut_lineage(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprint(F.col("text"), shingle_words).alias("fp")))
    smallest = printed.groupBy("fp").agg(F.min("doc_id").alias("doc_id"))
    groups = connected_components(close_links(smallest.select("fp"))).withColumnRenamed("node", "fp")
    grouped = smallest.join(groups, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    first = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return printed.join(grouped.select("fp", "component").join(first, "component").select("fp", F.col("component").alias("component_fp"), "component_id"), "fp").select("doc_id", "text_hash", "fp", "component_fp", "component_id")


def keep_one(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near copies: of each group the smallest doc_id stays."""
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    kept = found.groupBy("component_fp").agg(F.min(order).alias("k")).select(F.col("k.doc_id").alias("id"), F.col("k.text_hash").alias("hash"))
    # The packed row keeps every column of the input, whatever its name.
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row"))
    first = rows.join(kept, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")), "left_semi")
    return first.dropDuplicates(["doc_id", "text_hash"]).select("row.*")
