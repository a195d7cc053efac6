"""Language identification: averaged embeddings of hashed subwords and a linear softmax.

The model is fitted in numpy by stochastic gradient descent on a bounded sample of labelled texts, drawn evenly
by language so that rare ones are learned too. As the
average of embeddings meets a linear layer, both fold into one table of scores per subword, which the
executors average over every whole text. A temperature fitted on texts kept from training makes the scores
probabilities, and the level below which a prediction is rejected keeps the share of wrong answers there at
``max_error``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .features import even_shares, gram_buckets, labelled_sample, summed
from .text import pieces

BUCKETS = 1 << 14
LETTER = re.compile(r"[^\W\d_]")
UNKNOWN = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # subword bucket x language
    bias: np.ndarray
    temperature: float = 1.0
    least: float = 0.0

    def probabilities(self, sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
        z = (sums / np.maximum(counts, 1)[:, None] + self.bias) / self.temperature
        e = np.exp(z - z.max(1, keepdims=True))
        return e / e.sum(1, keepdims=True)


def fit(docs: DataFrame, rows: int = 4000, dims: int = 16, epochs: int = 8, rate: float = 20.0, max_error: float = 0.01,
        seed: int = 1) -> LanguageModel:
    """Fit on about ``rows`` texts of ``docs`` (doc_id, text, lang) with a language; a fifth calibrates.

    In calibration each text stands for as many as it was drawn from, so errors are weighed by the languages' own shares.
    """
    shares = even_shares(docs, "lang", rows)
    labels, features, counts, offsets = labelled_sample(docs, "lang", rows, BUCKETS, gram_buckets, shares=shares)
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([UNKNOWN], np.zeros((BUCKETS, 1)), np.zeros(1))
    y = np.array([languages.index(x) for x in labels])
    rng = np.random.default_rng(seed)
    embed, out, bias = rng.normal(0, 0.1, (BUCKETS, dims)), rng.normal(0, 0.1, (dims, len(languages))), np.zeros(len(languages))
    order = rng.permutation(len(y))
    first = np.unique(y[order], return_index=True)[1]  # one text of each language always trains
    rest = np.delete(order, first)
    held, train = rest[: len(y) // 5], np.concatenate((order[first], rest[len(y) // 5 :]))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(train):
            part = slice(offsets[i], offsets[i + 1])
            if part.start == part.stop:
                continue
            f, w = features[part], counts[part] / counts[part].sum()
            mean = w @ embed[f]
            z = mean @ out + bias
            p = np.exp(z - z.max())
            p /= p.sum()
            p[y[i]] -= 1
            back = out @ p
            out -= 0.02 * step * np.outer(mean, p)
            bias -= 0.001 * step * p
            embed[f] -= step * w[:, None] * back
    model = LanguageModel(languages, embed @ out, bias)
    if len(held):
        owner = np.repeat(np.arange(len(y)), np.diff(offsets))
        sums = np.stack([np.bincount(owner, counts * model.scores[features, c], len(y)) for c in range(len(languages))], 1)[held]
        total = np.bincount(owner, counts, len(y))[held]
        weight = np.array([1 / shares[labels[i]] for i in held])

        def loss(t: float) -> float:
            model.temperature = t
            return -np.average(np.log(model.probabilities(sums, total)[np.arange(len(held)), y[held]] + 1e-12), weights=weight)

        model.temperature = min(np.geomspace(0.1, 10, 41), key=loss)
        p = model.probabilities(sums, total)
        best, wrong = p.max(1), p.argmax(1) != y[held]
        down = np.argsort(-best)
        fine = np.flatnonzero(np.cumsum((wrong * weight)[down]) <= max_error * np.cumsum(weight[down]))
        model.least = float(best[down][fine[-1]]) if len(fine) else 1.0
    return model


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id") -> DataFrame:
    """Per row: the id column, lang_pred, score (its probability) and accepted (the score passes the rejection level).

    A null text or one without a letter is ``und`` with score 0 and not accepted.
    """
    rows = docs.select(F.col(id_col), F.col("text").alias("_text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = rows.select(id_col, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("accepted")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            for first, data, offsets in pieces(batch.column(1), 1 << 20):
                n = len(offsets) - 1
                bucket, owner = gram_buckets(data, offsets, BUCKETS)
                p = m.probabilities(summed(m.scores, bucket, owner, n), np.bincount(owner, minlength=n))
                part = batch.slice(first, n)
                letters = np.array([bool(t and LETTER.search(t)) for t in part.column(1).to_pylist()])
                best = np.where(letters, p.max(1), 0.0)
                names = [m.languages[k] if ok else UNKNOWN for k, ok in zip(p.argmax(1), letters)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(names, pa.string()), pa.array(best),
                                                  pa.array(letters & (best >= m.least))], names=schema.names)

    return rows.mapInArrow(run, schema)
