"""Quality scores from a regularised quadratic discriminant.

A document becomes a vector of transformed statistics of its whole text. Each class
gets a mean and a covariance, shrunk towards the pooled covariance so that a
statistic that hardly varies in one class can't decide alone. The score compares
the two log densities: Mahalanobis distances through Cholesky factors that are
computed once and sent to the workers.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookflow.llm.text import small_batches

STATISTICS = ("length", "word_length", "symbols", "digits", "capitals", "distinct_words", "distinct_lines", "repeats")


def statistics(text: bytes) -> tuple[float, ...]:
    """The vector of one UTF-8 text: logs of sizes, arcsine-rooted shares."""
    words = text.split()
    n, size = max(len(words), 1), max(len(text), 1)
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    share = lambda part, whole: float(np.arcsin(np.sqrt(min(part / max(whole, 1), 1.0))))
    without = lambda drop: size - len(text.translate(None, drop)) if text else 0
    return (
        float(np.log1p(len(words))),
        float(np.log1p((len(text) - len(words)) / n)),
        share(without(b"#*$%&|<>!{}[]\\^~=_"), size),
        share(without(b"0123456789"), size),
        share(without(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"), size),
        # The share of distinct words falls with length; its power of the length does less.
        float(np.log1p(len(set(words))) / np.log1p(n)),
        share(len(set(lines)), len(lines)),
        share(sum(map(bytes.__eq__, words, words[1:])), n),
    )


def add_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the array column ``stats``; null texts count as empty."""
    small_batches(docs.sparkSession)

    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array([statistics(x.as_py() or b"") for x in texts.cast(pa.binary())], pa.list_(pa.float64()))

    return docs.withColumn("stats", measured(F.col(text)))


@dataclass
class Discriminant:
    """Means, inverse Cholesky factors and log weights of class 0 and class 1."""

    means: np.ndarray
    inverses: np.ndarray
    offsets: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row."""
        density = [self.offsets[k] - 0.5 * np.square((x - self.means[k]) @ self.inverses[k].T).sum(1) for k in (0, 1)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def fit(labelled: DataFrame, shrinkage: float = 0.3) -> Discriminant:
    """Fit on rows with ``stats`` and ``quality`` (0 or 1); other labels are skipped.

    The moments are plain sums over all rows, so the fit is one distributed
    aggregation. Unless both classes have rows there is nothing to tell apart, and the
    model gives every document 0.5.
    """
    d = len(STATISTICS)
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    x = lambda i: F.col("stats")[i]
    sums = [F.sum(x(i)) for i in range(d)] + [F.sum(x(i) * x(j)) for i, j in pairs]
    rows = {r["quality"]: r for r in labelled.where("quality in (0, 1)").groupBy("quality").agg(F.count("*").alias("n"), F.array(*sums).alias("sums")).collect()}
    if len(rows) < 2:
        return Discriminant(np.zeros((2, d)), np.zeros((2, d, d)), np.zeros(2))
    counts, means, scatters = [], [], []
    for k in (0, 1):
        n, s = rows[k]["n"], np.array(rows[k]["sums"])
        second = np.zeros((d, d))
        for (i, j), v in zip(pairs, s[d:], strict=True):
            second[i, j] = second[j, i] = v / n
        counts.append(n)
        means.append(s[:d] / n)
        scatters.append(second - np.outer(means[k], means[k]))
    pooled = (counts[0] * scatters[0] + counts[1] * scatters[1]) / sum(counts)
    pooled += np.eye(d) * (1e-3 * np.trace(pooled) / d + 1e-9)
    factors = [np.linalg.cholesky((1 - shrinkage) * s + shrinkage * pooled) for s in scatters]
    offsets = [np.log(c / sum(counts)) - np.log(np.diag(f)).sum() for c, f in zip(counts, factors, strict=True)]
    return Discriminant(np.array(means), np.array([np.linalg.inv(f) for f in factors]), np.array(offsets))


def add_score(df: DataFrame, model: Discriminant) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) from ``stats``.

    Every row gets a score, empty texts too; repeated rows get equal scores and
    empty tables stay empty.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(stats: pa.Array) -> pa.Array:
        values = stats.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))
        return pa.array(shared.value.score(values))

    return df.withColumn("score", scored("stats"))
