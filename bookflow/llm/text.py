"""Text helpers that the operators of this package share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The six white-space characters that part words: tab to carriage return, and space.
BLANKS = " \t\n\x0b\f\r"


def words(text: Column) -> Column:
    """The white-space separated words of a text as an array; none for null or blank text."""
    bare = F.btrim(text, F.lit(BLANKS))
    return F.when(bare != "", F.split(bare, r"[ \t-\r]+")).otherwise(F.array().cast("array<string>"))


def lower_ascii(text: Column) -> Column:
    """Lower-cases A-Z and leaves every other letter as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def fold(doc_id: Column, folds: int) -> Column:
    """A stable fold number from a document's id; null ids fall into fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0)).cast("int")


def once(udf):
    """Keep a filter on a function's result from running the function again below the filter."""
    return udf.asNondeterministic()


def small_batches(spark: SparkSession, rows: int = 500) -> None:
    """Bound the rows of an Arrow batch, so that a batch of very long texts fits in a worker."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


def small_enough(df: DataFrame, rows: int = 100_000) -> DataFrame:
    """Broadcast a materialised table of at most ``rows`` rows; leave a larger one to a shuffled join."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
