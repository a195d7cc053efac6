"""Mixing sources to target weights by iterative proportional fitting, then calibrated sampling.

Tokens (words) are summed by source, language and topic. The sums are raked until each margin has its target share,
which gives every cell a weight; documents are then drawn with a probability set by their cell, scaled so that the
expected tokens meet the budget and no probability exceeds one. A document's draw depends only on its text and id, so a
repeated run selects the same documents.

Topics are clusters of hashed word counts, fitted on all documents. Every source and language has its own target.
Up to ``MOST_CELLS`` cells are raked in memory; beyond that the cells and each margin's factors stay Spark tables.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from .features import word_buckets
from .text import address, pieces, stored, without, written

BUCKETS = 512
MOST_CELLS = 1 << 18
MISSING = "(none)"
MARGINS = ("source", "lang", "topic")


def with_words(docs: DataFrame) -> DataFrame:
    """All columns of ``docs`` but the last, text, which becomes tokens (its number of words), buckets and counts (of its hashed words)."""
    schema = StructType([*docs.schema[:-1], StructField("tokens", LongType()), StructField("buckets", BinaryType()), StructField("counts", BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in pieces(batch.column(batch.num_columns - 1), 1 << 20):
                n = len(offsets) - 1
                bucket, owner = word_buckets(data, offsets, BUCKETS)
                table = np.bincount(owner.astype(np.int64) * BUCKETS + bucket, minlength=n * BUCKETS)
                found = np.flatnonzero(table)
                cuts = np.searchsorted(found, np.arange(n + 1) * BUCKETS)
                packed = [pa.array([x[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())
                          for x in ((found % BUCKETS).astype("<u2"), table[found].astype("<u4"))]
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(first, n).columns[:-1], pa.array(np.bincount(owner, minlength=n)), *packed], names=schema.names)

    return docs.mapInArrow(run, schema)


def unit_vectors(buckets: pa.Array, counts: pa.Array) -> np.ndarray:
    """Square-rooted word counts of each text, scaled to length one; a text without words is all zeros."""
    packed = buckets.to_pylist()
    x = np.zeros((len(packed), BUCKETS))
    owner = np.repeat(np.arange(len(packed)), [len(b) // 2 for b in packed])
    x[owner, np.frombuffer(b"".join(packed), "<u2")] = np.sqrt(np.frombuffer(b"".join(counts.to_pylist()), "<u4"))
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def fit_topics(words: DataFrame, topics: int, rounds: int = 10, seed: int = 1) -> np.ndarray:
    """Centres (unit vectors) of up to ``topics`` clusters of all texts in ``words`` (buckets, counts), starting from distinct ones.

    Sums are of whole numbers, so their order, which differs between runs, does not change the centres.
    """
    words = words.where(F.octet_length("buckets") > 0).select("buckets", "counts")
    key = F.xxhash64("buckets", "counts", F.lit(seed))
    keys = [r.key for r in words.select(key.alias("key")).distinct().orderBy("key").limit(topics).collect()]
    if not keys:
        return np.zeros((1, BUCKETS))
    first = words.where(key.isin(keys)).groupBy(key.alias("key")).agg(F.min(F.struct("buckets", "counts")).alias("text")).orderBy("key").collect()
    centres = unit_vectors(pa.array([bytes(r.text.buckets) for r in first]), pa.array([bytes(r.text.counts) for r in first]))
    for _ in range(rounds):
        def add(batches: Iterator[pa.RecordBatch], centres: np.ndarray = centres) -> Iterator[pa.RecordBatch]:
            total = np.zeros(centres.shape, np.int64)
            for batch in batches:
                x = unit_vectors(batch.column(0), batch.column(1))
                nearest = (x @ centres.T).argmax(1)
                total += ((nearest == np.arange(len(centres))[:, None]).astype(float) @ np.rint(x * 2**20)).astype(np.int64)
            topic, bucket = np.nonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(topic, pa.int32()), pa.array(bucket, pa.int32()), pa.array(total[topic, bucket])],
                                             names=["topic", "bucket", "total"])

        got = words.mapInArrow(add, "topic int, bucket int, total bigint").groupBy("topic", "bucket").agg(F.sum("total").alias("total")).toPandas()
        sums = np.zeros(centres.shape)
        sums[got["topic"], got["bucket"]] = got["total"]
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.maximum(length, 1), centres)
    return centres


def with_topic(words: DataFrame, centres: np.ndarray) -> DataFrame:
    """``words`` with the topic of each text in place of its buckets and counts."""
    shared = words.sparkSession.sparkContext.broadcast(centres)
    schema = StructType([*words.schema[:-2], StructField("topic", IntegerType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *others, buckets, counts = batch.columns
            topic = (unit_vectors(buckets, counts) @ shared.value.T).argmax(1)
            yield pa.RecordBatch.from_arrays([*others, pa.array(topic, pa.int32())], names=schema.names)

    return words.mapInArrow(run, schema)


def rake(tokens: np.ndarray, targets: list[np.ndarray], rounds: int = 200, close: float = 1e-9) -> np.ndarray:
    """Scale ``tokens`` until the sums along every axis have the shares in ``targets``; the total stays.

    Values without tokens get none; the others share their target.
    """
    fitted, total = tokens.astype(float), tokens.sum()
    if not total:
        return fitted
    for _ in range(rounds):
        off = 0.0
        for axis, target in enumerate(targets):
            rest = tuple(a for a in range(fitted.ndim) if a != axis)
            now = fitted.sum(rest)
            want = np.where(now > 0, target, 0)
            factor = np.divide(want / want.sum() * total, now, out=np.zeros_like(now), where=now > 0)
            off = max(off, np.abs(factor[now > 0] - 1).max())
            fitted *= factor.reshape([-1 if a == axis else 1 for a in range(fitted.ndim)])
        if off < close:
            break
    return fitted


def probabilities(tokens: np.ndarray, fitted: np.ndarray, budget: float) -> np.ndarray:
    """Sampling probability of each cell: in proportion to fitted over present tokens, at most one, for ``budget`` tokens."""
    ratio = np.divide(fitted, tokens, out=np.zeros(tokens.shape), where=tokens > 0)
    low, high = 0.0, 1.0 / ratio[ratio > 0].min() if (ratio > 0).any() else 1.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if (np.minimum(1, middle * ratio) * tokens).sum() < budget else (low, middle)
    return np.minimum(1, high * ratio)


def margin_target(values: pd.Index, tokens: np.ndarray, evenness: float, given: dict) -> np.ndarray:
    """Weights wanted for the values of one margin: the shares in ``given``; the others divide what is left by their evened tokens."""
    even = np.where(tokens > 0, tokens.astype(float) ** (1 - evenness), 0)
    named = values.isin(list(given))
    others = np.where(named, 0, even)
    left = max(0.0, 1 - sum(given.values())) if given else 1.0
    return np.where(named, [given.get(v, 0.0) for v in values], left * others / max(others.sum(), 1e-300))


def _raked_in_memory(cells: DataFrame, share: float, evenness: float, given: dict) -> DataFrame:
    sums = cells.toPandas()
    axes = [pd.Index(sorted(sums[m].unique())) for m in MARGINS]
    at = tuple(a.get_indexer(sums[m]) for a, m in zip(axes, MARGINS))
    tokens = np.zeros([max(1, len(a)) for a in axes])
    tokens[at] = sums["tokens"]
    targets = [margin_target(axes[a], tokens.sum(tuple(b for b in range(3) if b != a)), evenness, given.get(m, {})) if len(axes[a]) else np.zeros(1)
               for a, m in enumerate(MARGINS)]
    chance = probabilities(tokens, rake(tokens, targets), share * tokens.sum())[at]
    table = pa.table({**{m: pa.array(sums[m]) for m in MARGINS}, "probability": chance})  # unlike a list, it needs no Python workers
    return F.broadcast(cells.sparkSession.createDataFrame(table))


def _raked_as_tables(cells: DataFrame, share: float, evenness: float, given: dict, rounds: int = 200, close: float = 1e-9) -> DataFrame:
    """The same by grouped sums and joins. Factors are kept as logarithms: where targets conflict, single ones grow without end."""
    filled = cells.where("tokens > 0")
    total = filled.agg(F.sum("tokens")).first()[0] or 0
    factors = {}
    for m in MARGINS:
        wanted = filled.groupBy(m).agg((F.sum("tokens") ** (1 - evenness)).alias("target"))
        if given.get(m):
            named = cells.sparkSession.createDataFrame(pa.table({m: list(given[m]), "named": list(map(float, given[m].values()))}))
            wanted = written(wanted.join(named, m, "left"), "targets")
            others = wanted.where("named is null").agg(F.sum("target")).first()[0] or 1.0
            left = max(0.0, 1 - sum(given[m].values()))
            wanted = wanted.select(m, F.coalesce("named", F.col("target") * (left / others)).alias("target"))
        wanted = written(wanted, "targets")
        whole = wanted.agg(F.sum("target")).first()[0] or 1.0
        factors[m] = wanted.select(m, (F.col("target") * (total / whole)).alias("target"), F.lit(0.0).alias(f"log_{m}"), F.lit(0.0).alias("step"))

    def weighed() -> DataFrame:
        out = filled
        for m in MARGINS:
            out = out.join(factors[m].select(m, f"log_{m}"), m)
        return out.select(*MARGINS, "tokens", F.exp(sum(F.col(f"log_{m}") for m in MARGINS)).alias("ratio"))

    for _ in range(rounds):
        off = 0.0
        for m in MARGINS:
            now = weighed().groupBy(m).agg(F.sum(F.col("tokens") * F.col("ratio")).alias("now"))
            step = F.coalesce(F.log(F.greatest("target", F.lit(1e-290))) - F.log("now"), F.lit(0.0))
            factors[m] = written(factors[m].join(now, m).select(m, "target", (F.col(f"log_{m}") + step).alias(f"log_{m}"), step.alias("step")), "factors")
            off = max(off, factors[m].agg(F.max(F.abs("step"))).first()[0] or 0.0)
        if off < close:
            break

    # The scale grows until the cells it fills up and the share of the others make the budget.
    fitted, scale = written(weighed(), "fitted"), share
    for _ in range(100):
        full = F.col("ratio") * scale >= 1
        sure, rest = fitted.agg(F.sum(F.when(full, F.col("tokens"))), F.sum(F.when(~full, F.col("tokens") * F.col("ratio")))).first()
        larger = (share * total - (sure or 0)) / rest if rest else scale
        if larger <= scale * (1 + 1e-12):
            break
        scale = larger
    chance = F.least(F.lit(1.0), F.col("ratio") * scale) if rest else F.lit(1.0)
    return cells.join(fitted.select(*MARGINS, chance.alias("chance")), list(MARGINS), "left").select(
        *MARGINS, F.coalesce("chance", F.lit(0.0)).alias("probability"))


def cell_chances(cells: DataFrame, share: float, evenness: float, most: int = MOST_CELLS, targets: dict | None = None) -> DataFrame:
    """(source, lang, topic, probability) for ``cells`` (source, lang, topic, tokens), each of them once."""
    values = cells.agg(*[F.count_distinct(m) for m in MARGINS]).first()
    return (_raked_in_memory if math.prod(values) <= most else _raked_as_tables)(cells, share, evenness, targets or {})


def mix_sources(docs: DataFrame, share: float = 0.7, evenness: float = 0.5, topics: int = 8,
                targets: dict[str, dict] | None = None) -> tuple[DataFrame, DataFrame]:
    """(``docs`` as a stored scan, one row per document: at, id, source, lang, topic, tokens, probability, sampled).

    ``targets`` gives shares of the drawn tokens by margin and value, such as ``{"source": {"web": 0.4}, "lang": {"en": 0.6}}``;
    the values it doesn't name divide the rest. They do so in proportion to their tokens to the power ``1 - evenness``: 0
    keeps the corpus's own mix, 1 gives every value the same weight. About ``share`` of all tokens is drawn; where a target
    asks for more than there is, all of it is taken and the others make up the budget. A null source or language is the
    value ``(none)``; a document without words has no tokens to weigh and the probability of its cell. The draw depends on
    id and text alone, so repeated rows are drawn alike, in whatever order rows are stored.
    """
    for m, shares in (targets or {}).items():
        if m not in MARGINS or min(shares.values(), default=1) < 0 or sum(shares.values()) > 1 + 1e-9:
            raise ValueError(f"targets of {m!r}: expected shares of {', '.join(MARGINS)} that add up to 1 at most")
    docs = stored(docs)
    rows = docs.select(address().alias("at"), F.col("doc_id").alias("id"), F.xxhash64("doc_id", "text", F.lit("mix")).alias("lot"),
                       *[F.coalesce(c, F.lit(MISSING)).alias(c) for c in MARGINS[:2]], "text")
    words = written(with_words(rows), "words")
    counted = written(with_topic(words, fit_topics(words, topics)), "topics")
    cells = written(counted.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")), "cells")
    draw = (F.col("lot").cast("double") / 2.0**64) + 0.5
    joined = counted.join(cell_chances(cells, share, evenness, targets=targets), list(MARGINS), "left")
    return docs, joined.select("at", "id", *MARGINS, "tokens", "probability", (draw < F.col("probability")).alias("sampled"))


def sample_mix(docs: DataFrame, **mix) -> DataFrame:
    """The sampled rows of ``docs``, with its columns."""
    docs, drawn = mix_sources(docs, **mix)
    return without(docs, drawn.where(~F.col("sampled")))
