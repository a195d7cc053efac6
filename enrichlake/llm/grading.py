"""Graded document quality: cumulative-link (ordinal) regression on hashed words.

One weight per hashed word serves all grades; ordered thresholds split the score into grades. So a document gets an
expected grade and the probability of reaching a given grade, by which it is selected. Words count by presence, and
words seen in fewer than ``least_texts`` training texts have no weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .features import labelled_sample, word_buckets
from .text import pieces

BUCKETS = 1 << 18


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class GradeModel:
    weights: np.ndarray
    thresholds: np.ndarray  # ascending; P(grade >= k + 1) = sigmoid(score - thresholds[k])

    def reach(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(scores[:, None] - self.thresholds)


def fit(rated: DataFrame, grades: int, rows: int = 12_000, epochs: int = 12, rate: float = 0.3, decay: float = 1e-4,
        least_texts: int = 4, seed: int = 1) -> GradeModel:
    """Fit on about ``rows`` rated texts of ``rated`` (doc_id, text, grade from 0 to ``grades - 1``)."""
    labels, features, _, offsets = labelled_sample(rated, "grade", rows, BUCKETS, word_buckets)
    y = np.array(labels, dtype=int)
    # Thresholds start at the observed shares; with no rating at all every grade is equally likely.
    share = np.array([(np.sum(y > k) + 1) / (len(y) + 2) for k in range(grades - 1)])
    cuts = -np.log(share / (1 - share))
    weights, seen = np.zeros(BUCKETS), np.bincount(features, minlength=BUCKETS) >= least_texts
    weight_sq, cut_sq = np.full(BUCKETS, 1e-2), np.full(grades - 1, 1.0)
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in rng.permutation(len(y)):
            f = features[offsets[i] : offsets[i + 1]]
            f = f[seen[f]]
            s, k = weights[f].sum(), y[i]
            # P(grade = k) is a difference of two neighbouring tails.
            high = sigmoid(s - cuts[k - 1]) if k else 1.0
            low = sigmoid(s - cuts[k]) if k < grades - 1 else 0.0
            p = max(high - low, 1e-9)
            up, down = high * (1 - high) / p, low * (1 - low) / p
            slope = down - up  # of the loss, by the score
            g = slope + decay * weights[f]
            weight_sq[f] += g * g
            weights[f] -= rate * g / np.sqrt(weight_sq[f]) / np.sqrt(max(len(f), 1))
            for j, d in ((k - 1, up), (k, -down)):
                if 0 <= j < grades - 1:
                    cut_sq[j] += d * d
                    cuts[j] -= 0.1 * rate * d / np.sqrt(cut_sq[j])
            cuts = np.maximum.accumulate(cuts)
    return GradeModel(weights, cuts)


def with_ratings(docs: DataFrame, ratings: DataFrame, rows: int = 12_000) -> DataFrame:
    """``docs`` that have one of about ``rows`` ratings drawn from ``ratings`` (doc_id, grade).

    The draw bounds what is broadcast, so texts stay where they are. Other columns of ``docs`` are left out.
    """
    known = ratings.where(F.col("grade").isNotNull())
    return docs.select("doc_id", "text").join(F.broadcast(known.sample(min(1.0, rows / max(1, known.count())), 0)), "doc_id")


def grade(docs: DataFrame, model: GradeModel, wanted: int, least: float = 0.5, id_col: str = "doc_id") -> DataFrame:
    """Per row: the id column, expected_grade, p_wanted (probability of grade ``wanted`` or better) and selected.

    A null or empty text has score 0, as if it held only words without weight.
    """
    rows = docs.select(F.col(id_col), F.col("text").alias("_text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = rows.select(id_col, F.lit(0.0).alias("expected_grade"), F.lit(0.0).alias("p_wanted"), F.lit(True).alias("selected")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            for first, data, offsets in pieces(batch.column(1), 1 << 20):
                n = len(offsets) - 1
                bucket, owner = word_buckets(data, offsets, BUCKETS)
                heavy = m.weights[bucket] != 0
                once = np.unique(owner[heavy].astype(np.int64) * BUCKETS + bucket[heavy])
                tails = m.reach(np.bincount(once // BUCKETS, m.weights[once % BUCKETS], n))
                p = tails[:, wanted - 1]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, n), pa.array(tails.sum(1)), pa.array(p), pa.array(p >= least)],
                                                 names=schema.names)

    return rows.mapInArrow(run, schema)
