"""Token totals by source, language and tokenizer version, maintained by deltas.

Totals are sums, so a change needs only its signed difference: an inserted document
adds its tokens, a deleted one takes them away, and a revised count does both. A
batch of changes becomes a few delta rows that are appended to the rollup's table;
nothing that was counted before is read again.

Every commit writes its rows under a number of its own and is then published by a single
file that names its batch. What a lost run left behind is never published, and a batch that
is delivered or retried twice counts once.

``follow`` takes a log of document changes, which only says what documents hold now. The
rollup therefore remembers what it counted for each document of the log.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookflow.llm.text import small_batches
from bookflow.session import cut_lineage
from bookflow.sinks.stored_book import read_or_empty

KEYS = ("source", "lang", "tokenizer")
DELTAS = "commit string, source string, lang string, tokenizer string, docs long, tokens long"
#: What the last change of a document counted, ``docs`` being 0 for a deleted one.
COUNTED = "commit string, doc_id long, change_id long, source string, lang string, tokenizer string, docs long, tokens long"
#: How the byte-pair vocabularies split text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def encoding(ranks: bytes):
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def count_tokens(docs: DataFrame, vocabulary: str, column: str = "tokens", text: str = "text") -> DataFrame:
    """Add each text's number of tokens; null texts have none.

    ``vocabulary`` is a rank file (``.tiktoken``) on the machine that starts the job.
    """
    small_batches(docs.sparkSession)
    with open(vocabulary, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        own = encoding(ranks.value)
        return pa.array([len(own.encode_ordinary(x.as_py() or "")) for x in texts], pa.int64())

    return docs.withColumns({column: counted(F.col(text))})


def inserted(counts: DataFrame) -> DataFrame:
    """Changes that add documents; ``counts`` has source, lang, tokenizer and tokens."""
    return counts.select(*KEYS, F.lit(1).cast("long").alias("docs"), F.col("tokens").cast("long").alias("tokens"))


def deleted(counts: DataFrame) -> DataFrame:
    """Changes that take documents away, with the counts they were added with."""
    return inserted(counts).select(*KEYS, (-F.col("docs")).alias("docs"), (-F.col("tokens")).alias("tokens"))


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes that replace counts, for instance by those of a new tokenizer version."""
    return deleted(before).unionByName(inserted(after))


class TokenRollup:
    """The totals kept under ``path``, a folder that the cluster shares."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path

    def _published(self) -> DataFrame:
        """One commit of each batch; ``upto`` is the last batch of a change log that it covers."""
        commits = read_or_empty(self.spark, f"{self.path}/commits", "batch string, commit string, upto long")
        return commits.groupBy("batch").agg(F.min("commit").alias("commit"), F.max("upto").alias("upto"))

    def _rows(self, table: str, kinds: str) -> DataFrame:
        return read_or_empty(self.spark, f"{self.path}/{table}", kinds).join(self._published().select("commit"), "commit", "left_semi")

    def _write(self, commit: str, table: str, rows: DataFrame) -> None:
        rows.select(F.lit(commit).alias("commit"), "*").write.mode("append").parquet(f"{self.path}/{table}")

    def _publish(self, batch: str, commit: str, upto: int | None = None) -> None:
        mark = self.spark.createDataFrame([(batch, commit, upto)], "batch string, commit string, upto long")
        mark.coalesce(1).write.mode("append").parquet(f"{self.path}/commits")

    def commit(self, batch: str, changes: DataFrame) -> None:
        """Apply a batch of changes once, however often it is committed.

        Null sources, languages and versions are groups of their own; null counts add
        nothing. An empty batch leaves the totals as they are.
        """
        if not self._published().where(F.col("batch") == batch).isEmpty():
            return
        commit = os.urandom(8).hex()
        self._write(commit, "deltas", summed(changes))
        self._publish(batch, commit)

    def follow(self, log: DataFrame) -> None:
        """Apply all batches of a change log that came after those applied before.

        ``log`` has batch_id, change_id, doc_id, kind (``delete``, or anything else for a new
        state), source, lang, tokenizer and tokens. The change with the greatest change_id
        holds, in whatever batch it came; changes that a newer one outran count nothing.
        Repeated rows count once, and an empty log changes nothing.
        """
        done = self._published().agg(F.max("upto")).first()[0]
        new = log if done is None else log.where(F.col("batch_id") > done)
        docs = F.when(F.col("kind") == "delete", 0).otherwise(1).cast("long").alias("docs")
        state = [*KEYS, "docs", "tokens"]
        new = cut_lineage(new.select("batch_id", "doc_id", "change_id", *KEYS, docs, F.coalesce("tokens", F.lit(0)).cast("long").alias("tokens")))
        upto = new.agg(F.max("batch_id")).first()[0]
        if upto is None:
            return
        # What was counted before stands in front of all new batches.
        counted = self._rows("counted", COUNTED).join(new.select("doc_id").distinct(), "doc_id", "left_semi")
        events = new.unionByName(counted.drop("commit").withColumn("batch_id", F.lit(None).cast("long")))
        latest = events.groupBy("doc_id", "batch_id").agg(F.max_by(F.struct(*state), "change_id").alias("now"), F.max("change_id").alias("change_id"))
        order = Window.partitionBy("doc_id").orderBy(F.col("batch_id").asc_nulls_first())
        newest = F.max("change_id").over(order.rowsBetween(Window.unboundedPreceding, -1))
        holding = latest.withColumn("newest", newest).where("newest is null or change_id > newest")
        steps = cut_lineage(holding.withColumn("before", F.lag("now").over(order)).where("batch_id is not null").drop("newest"))
        added = steps.select("now.*").where("docs > 0")
        removed = steps.select("before.*").where("docs > 0").withColumns({"docs": -F.col("docs"), "tokens": -F.col("tokens")})
        commit = os.urandom(8).hex()
        self._write(commit, "deltas", summed(added.unionByName(removed)))
        last = steps.groupBy("doc_id").agg(F.max("change_id").alias("change_id"), F.max_by("now", "change_id").alias("now"))
        self._write(commit, "counted", last.select("doc_id", "change_id", "now.*"))
        self._publish(f"log {upto}", commit, upto)

    def totals(self) -> DataFrame:
        """Documents and tokens by source, language and tokenizer; groups without documents are left out."""
        return summed(self._rows("deltas", DELTAS)).where("docs <> 0 or tokens <> 0")


def summed(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*KEYS).agg(F.sum("docs").alias("docs"), F.coalesce(F.sum("tokens"), F.lit(0)).alias("tokens"))
