"""Hashed text features for small linear models, computed by the executors over whole texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import CODES, mix, pieces, word_hashes

GRAMS = (2, 4)


def gram_buckets(data: np.ndarray, offsets: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """(bucket, text number) of every byte 2- and 4-gram that lies inside one text."""
    codes, found, owner = CODES[data], [], []
    text = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
    for n in GRAMS:
        if len(data) < n:
            continue
        h = codes[: len(data) - n + 1].copy()
        for k in range(1, n):
            h *= np.uint64(0x100000001B3)
            h += codes[k : len(data) - n + 1 + k]
        inside = text[: len(h)] == text[n - 1 :]
        found.append(((h >> np.uint64(40)) % np.uint64(buckets)).astype(np.int32)[inside])
        owner.append(text[: len(h)][inside])
    return (np.concatenate(found), np.concatenate(owner)) if found else (np.zeros(0, np.int32), np.zeros(0, np.int32))


def word_buckets(data: np.ndarray, offsets: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """(bucket, text number) of every word."""
    hashes, starts = word_hashes(data, offsets)
    return ((mix(hashes) >> np.uint64(20)) % np.uint64(buckets)).astype(np.int32), np.repeat(
        np.arange(len(offsets) - 1, dtype=np.int32), np.diff(starts))


def even_shares(docs: DataFrame, label: str, rows: int, least: int = 20) -> dict:
    """Share of each label's texts to draw for about ``rows`` in all: equally many of each, or all of a label with fewer.

    However many labels there are, about ``least`` texts of each are drawn, if it has them.
    """
    sizes = sorted(map(tuple, docs.where(F.col(label).isNotNull()).groupBy(label).count().collect()), key=lambda x: x[::-1])
    shares = {}
    for i, (name, n) in enumerate(sizes):
        each = max(least, rows / (len(sizes) - i))
        shares[name] = min(1.0, each / n)
        rows -= min(n, each)
    return shares


def labelled_sample(docs: DataFrame, label: str, rows: int, buckets: int, kind: Callable, seed: int = 0, shares: dict | None = None):
    """(labels, feature numbers, counts, row offsets) of about ``rows`` labelled texts, for the driver.

    Every labelled row has the same chance, or that of its label in ``shares``, so repeated keys or texts cannot make the sample grow. Executors turn whole texts into counts of at
    most ``buckets`` features, which bounds what the driver gets, however long the texts are.
    """
    chosen = docs.where(F.col(label).isNotNull()).select(F.col(label).alias("label"), "text")
    drawn = chosen.sample(min(1.0, rows / max(1, chosen.count())), seed) if shares is None else chosen.sampleBy("label", shares, seed)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pyarrow as pa

        for batch in batches:
            out = []
            for first, data, offsets in pieces(pa.array(batch["text"], pa.string(), from_pandas=True)):
                bucket, owner = kind(data, offsets, buckets)
                both, n = np.unique(owner.astype(np.int64) * buckets + bucket, return_counts=True)
                cut = np.searchsorted(both, np.arange(len(offsets)) * buckets)
                for i in range(len(offsets) - 1):
                    part = slice(cut[i], cut[i + 1])
                    out.append((batch["label"].iloc[first + i], (both[part] - i * buckets).astype("<i4").tobytes(), n[part].astype("<i4").tobytes()))
            yield pd.DataFrame(out, columns=["label", "features", "counts"])

    kind_of = chosen.schema["label"].dataType.simpleString()
    got = sorted(map(tuple, drawn.mapInPandas(count, f"label {kind_of}, features binary, counts binary").collect()), key=lambda r: r[1:] + r[:1])
    features = [np.frombuffer(r[1], "<i4") for r in got]
    offsets = np.cumsum([0, *map(len, features)])
    none = np.zeros(0, np.int32)
    return [r[0] for r in got], np.concatenate([none, *features]), np.concatenate([none, *[np.frombuffer(r[2], "<i4") for r in got]]), offsets


def summed(table: np.ndarray, bucket: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """Sum of ``table`` rows over each text's features."""
    return np.stack([np.bincount(owner, weights=table[bucket, c], minlength=texts) for c in range(table.shape[1])], axis=1)
