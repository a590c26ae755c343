"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts hashed n-grams of one to three characters per language; the counts
become a matrix of log probabilities that is broadcast. A batch of texts is scored
as a sparse product: the matrix rows of all its n-grams are gathered and summed
per text. Texts of any length are read whole, in slices.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookflow.llm.text import once, small_batches
from bookflow.session import cut_lineage

BUCKETS = 1 << 15
#: The matrix has at most so many cells; with many languages, n-grams share fewer buckets.
CELLS = 1 << 24
ORDERS = (1, 2, 3)
SLICE = 1 << 18
#: Overlapping n-grams repeat the same evidence; a text counts as this many at most.
EVIDENCE = 64


@dataclass
class LanguageModel:
    languages: list[str]
    log_prob: np.ndarray  # (buckets, languages); the number of buckets is a power of two
    log_prior: np.ndarray


def ngram_buckets(text: str, buckets: int = BUCKETS) -> np.ndarray:
    """The hash buckets of all n-grams of a lower-cased text."""
    chars = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    found = []
    for n in ORDERS:
        if len(chars) >= n:
            h = np.full(len(chars) - n + 1, n, np.uint32)
            for k in range(n):
                h = (h ^ chars[k : len(chars) - n + 1 + k]) * np.uint32(0x9E3779B1)
                h ^= h >> np.uint32(15)
            found.append(h & np.uint32(buckets - 1))
    return np.concatenate(found) if found else np.empty(0, np.uint32)


def slices(text: str) -> Iterator[str]:
    """A text in slices that overlap by the longest n-gram's rest."""
    for at in range(0, max(len(text), 1), SLICE):
        yield text[at : at + SLICE + max(ORDERS) - 1]


def train(labelled: DataFrame, max_docs: int = 10_000) -> LanguageModel:
    """Fit the model on rows with text and lang.

    Learns every language from at most about ``max_docs`` different texts, chosen by a
    hash; copies count once. Rows with a null are skipped; without any others the model
    has no languages.
    """
    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    hashed = rows.select("lang", F.xxhash64("text").alias("hash")).distinct()
    counts = cut_lineage(hashed.groupBy("lang").agg(F.count("*").alias("texts")))
    languages = sorted(r["lang"] for r in counts.collect())
    if not languages:
        return LanguageModel([], np.empty((BUCKETS, 0), np.float32), np.empty(0, np.float32))
    buckets = min(BUCKETS, 1 << max(CELLS // len(languages), 1).bit_length() - 1)
    # The hash is compared in full: a sample of a huge table is a small share of it.
    place_in_order = F.xxhash64("text") / float(1 << 64) + 0.5
    kept = rows.join(F.broadcast(counts), "lang").where(place_in_order * F.col("texts") < max_docs).select("text", "lang").distinct()
    small_batches(labelled.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist(), strict=True):
                own = totals.setdefault(lang, np.zeros(buckets, np.int64))
                for part in slices(text):
                    own += np.bincount(ngram_buckets(part, buckets), minlength=buckets)
        for lang, own in totals.items():
            used = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used)), pa.array(used), pa.array(own[used])], names=["lang", "bucket", "n"])

    # One worker's totals cover many small partitions, which keeps the partial counts few.
    grams = kept.repartition(16).mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    table = np.full((buckets, len(languages)), 0.5)
    place = {x: i for i, x in enumerate(languages)}
    columns = np.fromiter((place[x] for x in grams["lang"].to_pylist()), np.int64, grams.num_rows)
    table[grams["bucket"].to_numpy(), columns] += grams["n"].to_numpy()
    # Equal priors: how much text a language has says nothing about the next text.
    return LanguageModel(languages, np.log(table / table.sum(0)).astype(np.float32), np.full(len(languages), -np.log(len(languages)), np.float32))


def language_scores(model: LanguageModel, text: str) -> np.ndarray:
    """The probability of each language, tempered by ``EVIDENCE``."""
    total, n = np.zeros(len(model.languages)), 0
    for part in slices(text):
        ids = ngram_buckets(part, len(model.log_prob))
        step = max(1, 4 * SLICE // max(4, len(model.languages)))
        for at in range(0, len(ids), step):
            total += model.log_prob[ids[at : at + step]].sum(0, dtype=np.float64)
        n += len(ids)
    total = total * min(1.0, EVIDENCE / max(n, 1)) + model.log_prior
    odds = np.exp(total - total.max())
    return odds / odds.sum()


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add lang_pred and score (0 to 1) to every row.

    Texts that are null or have no letter are ``und`` with score 0. Equal scores go
    to the first language by name. Repeated rows get equal results; empty tables stay
    empty. A model without languages predicts ``und`` throughout.
    """
    spark = docs.sparkSession
    small_batches(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        fitted = shared.value
        if not fitted.languages:
            return pa.nulls(len(texts), pa.struct([("lang_pred", pa.string()), ("score", pa.float64())]))
        best: list[tuple[str, float]] = []
        for value in texts:
            p = language_scores(fitted, value.as_py() or "")
            best.append((fitted.languages[int(p.argmax())], float(p.max())))
        return pa.StructArray.from_arrays([pa.array([b for b, _ in best], pa.string()), pa.array([s for _, s in best], pa.float64())], names=["lang_pred", "score"])

    has_letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(model.languages))
    found = docs.withColumns(dict(letter_=has_letter, found_=once(predict)(F.col(text))))
    pick: dict[str, Column] = {"lang_pred": F.when(F.col("letter_"), F.col("found_.lang_pred")).otherwise("und"), "score": F.when(F.col("letter_"), F.col("found_.score")).otherwise(0.0)}
    return found.withColumns(pick).drop("letter_", "found_")
