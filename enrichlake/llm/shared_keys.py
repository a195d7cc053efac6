"""Which keys of a text occur elsewhere: exact counts over a whole table, told back to where the keys came from.

Rows are grouped in slices (runs of rows of one stored file). Each slice sends its distinct 64-bit keys once, packed in
arrays by bucket (their leading bits); each bucket adds up the counts and answers every slice with those of its keys
that occur twice or more. A key that a third of all rows share so costs one entry per slice, not one per row, and no
row leaves its slice. The number of buckets follows the input, so a bucket stays at a few million keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 4 << 20
BUCKET_KEYS = 2 << 20
BLOCKS = "slice bigint, bucket int, keys binary, counts binary"
NAMES = ["slice", "bucket", "keys", "counts"]


def slicing(stored_docs: DataFrame, size: Column, keys_per_byte: float) -> tuple[Column, int]:
    """(slice of each row, number of leading bits that name a bucket) for a stored table whose rows have ``size`` bytes."""
    n, total = stored_docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(size), F.lit(0))).first()
    rows = max(1, int(SLICE_BYTES * n / max(total, 1)))
    bits = max(3, int(total * keys_per_byte / BUCKET_KEYS).bit_length())
    return F.xxhash64(F.col("_metadata.file_path"), F.floor(F.col("_metadata.row_index") / rows)), bits


def blocks(slice_id: int, keys: np.ndarray, bits: int, short: bool) -> pa.RecordBatch:
    """Rows of ``BLOCKS`` for the keys of one slice, repeated ones counted. ``short`` keys keep 32 bits beside the bucket's."""
    ids, counts = np.unique(keys >> np.uint64(32 - bits) if short else keys, return_counts=True)
    bucket = (ids >> np.uint64(32 if short else 64 - bits)).astype(np.int32)
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
    ends = np.append(cuts[1:], len(ids))
    ids, counts = ids.astype("<u4" if short else "<u8"), counts.astype("<u4")
    return pa.RecordBatch.from_arrays([
        pa.array(np.full(len(cuts), slice_id, np.int64)), pa.array(bucket[cuts]),
        pa.array([ids[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()),
        pa.array([counts[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary())], names=NAMES)


def count_keys(sent: DataFrame, short: bool) -> DataFrame:
    """The answers: for every slice and bucket, the keys that occur twice or more in all, with their counts."""
    kind = "<u4" if short else "<u8"

    def count(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x, kind) for x in table["keys"].to_pylist()]
        keys, back = np.unique(np.concatenate(parts), return_inverse=True)
        total = np.bincount(back, np.concatenate([np.frombuffer(x, "<u4") for x in table["counts"].to_pylist()]), len(keys))
        total, at = np.minimum(total, 2**32 - 1).astype("<u4"), 0
        out_keys, out_counts = [], []
        for part in parts:
            mine = total[back[at : at + len(part)]]
            at += len(part)
            out_keys.append(part[mine > 1].tobytes())
            out_counts.append(mine[mine > 1].tobytes())
        return pa.Table.from_arrays([table["slice"], table["bucket"], pa.array(out_keys, pa.binary()), pa.array(out_counts, pa.binary())], names=NAMES)

    return sent.groupBy("bucket").applyInArrow(count, BLOCKS).where(F.octet_length("keys") > 0)


class Answers:
    """Counts of a slice's keys; a key without an answer occurs once."""

    def __init__(self, table: pa.Table, bits: int, short: bool):
        none = np.zeros(0, np.uint64)
        self.shift = np.uint64(32 - bits if short else 0)
        keys = [np.frombuffer(k, "<u4" if short else "<u8").astype(np.uint64) | (np.uint64(b << 32) if short else np.uint64(0))
                for b, k in zip(table["bucket"].to_pylist(), table["keys"].to_pylist())]
        counts = [np.frombuffer(c, "<u4") for c in table["counts"].to_pylist()]
        self.keys, first = np.unique(np.concatenate([none, *keys]), return_index=True)
        self.counts = np.concatenate([np.zeros(0, np.uint32), *counts])[first]

    def of(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.ones(len(keys), np.int64)
        ids = keys >> self.shift
        at = np.minimum(np.searchsorted(self.keys, ids), len(self.keys) - 1)
        return np.where(self.keys[at] == ids, self.counts[at], 1).astype(np.int64)


def send_keys(rows: DataFrame, keys_of: Callable[[pa.Array], Iterator[np.ndarray]], bits: int, short: bool) -> DataFrame:
    """``BLOCKS`` of ``rows`` (slice, content): ``keys_of`` yields the keys of a column of contents in portions."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            cuts = np.flatnonzero(np.diff(ids, prepend=ids[:1] ^ 1)) if len(ids) else []
            for a, b in zip(cuts, [*cuts[1:], len(ids)]):
                for keys in keys_of(batch.column(1).slice(a, b - a)):
                    if len(keys):
                        yield blocks(int(ids[a]), keys, bits, short)

    return rows.mapInArrow(run, BLOCKS)
