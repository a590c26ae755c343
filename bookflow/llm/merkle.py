"""Merkle manifest of a dataset: one root digest, and a proof for every row.

Each source is a tree over its rows, and a top tree joins the roots of the sources. A
parent's children are spread into one column per slot: hashing the joined columns gives
the parent, and leaving out a child's own column gives its siblings. Siblings of all
levels up to the root are the child's proof: whoever holds a row and its proof can fold
them to the root and tell whether the row was changed.

Every level has a ``FANOUT``-th of the rows below it, and each parent is a group of at
most ``FANOUT`` rows, so one source may hold any share of the data. Proofs grow from the
root down and are shared by all rows of a parent until the last step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookflow.llm.text import small_enough
from bookflow.session import cut_lineage

FANOUT = 16


def digest_row(*columns: Column) -> Column:
    """Hex SHA-256 of values in order, each as its length in bytes, a colon and the value; ``-`` for null."""

    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, columns)), 256)


def number_rows(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """Add ``place``, a row's number from 0 in its group by ``order``, and ``size``, the rows of the group.

    ``group`` has no nulls. Rows are sorted across the cluster. Each sorted partition numbers its own rows, and
    the counts of the partitions before it give the start: no group stands in one task.
    """
    ordered = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    marked = cut_lineage(ordered.withColumn("id_", F.monotonically_increasing_id()))
    # The id holds the partition in its upper bits and counts the rows in the lower 33.
    marked = marked.withColumn("part_", F.shiftright("id_", 33))
    runs = marked.groupBy(group, "part_").agg(F.min("id_").alias("first_"), F.count("*").alias("n_"))
    whole = Window.partitionBy(group)
    before = F.sum("n_").over(whole.orderBy("part_")) - F.col("n_")
    starts = cut_lineage(runs.select(group, "part_", (before - F.col("first_")).alias("shift_"), F.sum("n_").over(whole).alias("size")))
    numbered = marked.join(small_enough(starts), [group, "part_"])
    return numbered.withColumn("place", F.col("id_") + F.col("shift_")).drop("id_", "part_", "shift_")


def add_parents(nodes: DataFrame) -> DataFrame:
    """One row per parent: tree, place, size, digest, and the children in ``slots``.

    ``nodes`` has tree, place, size (the nodes of this level in the tree), digest and row.
    A tree's only node is not hashed again.
    """
    slot = F.col("place") % FANOUT
    columns = [F.max(F.when(slot == i, F.struct("digest", "row"))).alias(f"slot{i}") for i in range(FANOUT)]
    spread = nodes.groupBy("tree", F.floor(F.col("place") / FANOUT).alias("place")).agg(F.max("size").alias("below"), *columns)
    joined = F.concat_ws("", *(F.col(f"slot{i}.digest") for i in range(FANOUT)))
    return spread.select(
        "tree",
        "place",
        F.ceil(F.col("below") / FANOUT).alias("size"),
        F.when(F.col("below") > 1, F.sha2(joined, 256)).otherwise(F.col("slot0.digest")).alias("digest"),
        (F.col("below") > 1).alias("hashed"),
        *(f"slot{i}" for i in range(FANOUT)),
    )


def add_proofs(parents: DataFrame) -> DataFrame:
    """One row per child of parents with subroot, root and proof: tree, place, digest, row, and its own proof."""

    def child(i: int) -> Column:
        beside = lambda slots: F.concat_ws("", *(F.col(f"slot{j}.digest") for j in slots))
        step = F.struct(beside(range(i)).alias("left"), beside(range(i + 1, FANOUT)).alias("right"))
        proof = F.when(F.col("hashed"), F.array_prepend("proof", step)).otherwise(F.col("proof"))
        own = F.struct((F.col("place") * FANOUT + i).alias("place"), F.col(f"slot{i}.digest").alias("digest"), F.col(f"slot{i}.row").alias("row"), proof.alias("proof"))
        return F.when(F.col(f"slot{i}").isNotNull(), own)

    children = F.explode(F.array_compact(F.array(*map(child, range(FANOUT)))))
    return parents.select("tree", "subroot", "root", children.alias("child")).select("tree", "subroot", "root", "child.*")


def grow(nodes: DataFrame) -> list[DataFrame]:
    """The levels of parents over numbered nodes, up to one root per tree."""
    levels = [cut_lineage(add_parents(nodes))]
    while (levels[-1].agg(F.max("size")).first()[0] or 0) > 1:
        above = levels[-1].select("tree", "place", "size", "digest", F.lit(None).cast("int").alias("row"))
        levels.append(cut_lineage(add_parents(above)))
    return levels


def prove(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """Carry the proofs of the trees' roots (tree, proof, subroot, root) down to the nodes under the lowest level."""
    found = levels[-1].join(small_enough(roots), "tree")
    for level in reversed(levels[:-1]):
        above = add_proofs(found).select("tree", "place", "proof", "subroot", "root")
        found = level.join(above, ["tree", "place"])
    return add_proofs(found)


def seal(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows with ``source`` and ``leaf``, the digest of the row.

    Rows of a source stand in the order of ``order``, ties by leaf; sources by code point.
    Nulls come first in both, and null is a source of its own. Equal rows are leaves
    of their own. The text of a row may be of any length, as only digests travel. Leave
    out wide columns; all that ``rows`` has is kept. An empty table has no root and gives
    no rows.
    """
    hashed = cut_lineage(rows.drop("subroot", "root", "proof").select("source", F.struct("*").alias("row")))
    sources = number_rows(hashed.select("source").distinct().withColumn("all", F.lit(0)), "all", "source")
    trees = cut_lineage(sources.select(F.col("source").alias("of"), F.col("place").alias("tree")))
    in_tree = hashed.join(small_enough(trees), F.col("source").eqNullSafe(F.col("of")))
    by = [f"by{i}_" for i in range(len(order))]
    placed = in_tree.select("tree", "row", F.col("row.leaf").alias("digest"), *(F.col(f"row.{c}").alias(b) for c, b in zip(order, by, strict=True)))
    levels = grow(number_rows(placed, "tree", *by, "digest").drop(*by))
    # The roots of the sources are the leaves of the top tree.
    no_row = F.lit(None).cast("int").alias("row")
    tops = levels[-1].select(F.lit(0).alias("tree"), F.col("tree").alias("place"), F.lit(trees.count()).alias("size"), "digest", no_row)
    top_levels = grow(tops)
    none = F.array().cast("array<struct<left:string,right:string>>")
    root = top_levels[-1].select("tree", none.alias("proof"), F.col("digest").alias("root"), F.lit(None).cast("string").alias("subroot"))
    roots = prove(top_levels, root).select(F.col("place").alias("tree"), "proof", F.col("digest").alias("subroot"), "root")
    return prove(levels, cut_lineage(roots)).select("row.*", "subroot", "root", "proof")


def siblings(proof: Column) -> Column:
    """All digests of a proof, level by level up to the root, as one text."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), "")


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def audit(docs: DataFrame, current: str = "current_text") -> DataFrame:
    """Seal documents and check their current texts against the root.

    ``docs`` has doc_id, source, lang, n_chars, text and the column ``current``, the text
    as it is found now. Returns doc_id, leaf, subroot, root, proof_sha256 (a digest of all
    siblings), folded_root (where the current text leads) and verified.
    """
    leaf = lambda text: digest_row(*map(F.col, ("doc_id", "source", "lang", "n_chars", text)))
    same = F.col("text").eqNullSafe(F.col(current))
    sealed = seal(docs.select("doc_id", "source", leaf("text").alias("leaf"), F.when(~same, leaf(current)).alias("changed")), "doc_id")
    folded = fold(F.coalesce("changed", "leaf"), F.col("proof")).alias("folded_root")
    found = sealed.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings(F.col("proof")), 256).alias("proof_sha256"), folded)
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
