"""Removal of long strings that occur more than once anywhere in a corpus.

The suffixes that start with a repeated string are found by refining buckets. Initially a suffix is in the bucket of its
q-gram. Each round refines the buckets by the pair of bucket identifiers at the suffix itself and at the offset where its known
part ends, which doubles that part; the identifiers of one round are what the next one pairs. A suffix that is alone in its
bucket is done and leaves. The last round names the whole strings sought.

Not every suffix needs an entry at first. Each string stands under the smallest q-gram identifier inside it, so equal
strings meet, and neighbours that share it form a segment with one entry. If the text that a whole segment covers has
its equal elsewhere, all its strings do; single suffixes are only entered where a bucket holds different covers.

Identifiers are 64-bit hashes of the strings they name. Texts are handled in slices; see ``shared_keys``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from .shared_keys import BLOCKS, NAMES, Answers, blocks, count_keys, send_keys, slicing
from .text import PIECE, mix, pieces, prefix_sums, run_hashes, stored

COVER = np.uint64(0xA5A5A5A5A5A5A5A5)
LATER = np.uint64(0xD1342543DE82EF95)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of ``width`` values."""
    n = len(values) - width + 1
    rows = np.concatenate((values, np.full(-len(values) % width, 2**64 - 1, np.uint64))).reshape(-1, width)
    ahead = np.minimum.accumulate(rows, 1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


@dataclass
class Segments:
    """Runs ``first`` to ``last`` of string starts (from byte ``base``) that share their smallest q-gram."""

    base: int
    first: np.ndarray
    last: np.ndarray
    gram: np.ndarray
    cover: np.ndarray
    twice: np.ndarray  # the q-gram occurs again within the segment's own text
    sums: np.ndarray
    size: int  # of a q-gram

    def starts(self, chosen: np.ndarray) -> np.ndarray:
        """Every string start in the chosen segments."""
        sizes = (self.last - self.first + 1)[chosen]
        before = np.cumsum(sizes) - sizes
        return np.repeat(self.first[chosen] - before, sizes) + np.arange(sizes.sum())

    def buckets(self, starts: np.ndarray, known: int) -> np.ndarray:
        """Identifiers of the buckets in which the suffixes at ``starts`` are once their first ``known`` bytes are told apart."""
        if known == self.size:
            return run_hashes(self.sums, starts, starts + known)
        return mix(self.buckets(starts, known // 2) * LATER + self.buckets(starts + known // 2, known // 2))


def segments(data: np.ndarray, offsets: np.ndarray, length: int, size: int) -> Iterator[Segments]:
    """Segments of all strings of ``length`` bytes that lie inside one text; long texts come in parts."""
    width = length - size + 1
    text = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
    for base in range(0, len(data) - length + 1, PIECE):
        part = data[base : base + PIECE + length - 1]
        owner = text[base : base + len(part)]
        sums, n = prefix_sums(part), len(part) - length + 1
        at = np.arange(len(part) - size + 1)
        grams = run_hashes(sums, at, at + size)
        least = _least(grams, width)
        inside = owner[:n] == owner[length - 1 :]
        new = np.ones(n, dtype=bool)
        new[1:] = (least[1:] != least[:-1]) | (owner[1:n] != owner[: n - 1]) | (inside[1:] != inside[:-1])
        first = np.flatnonzero(new)
        last = np.append(first[1:], n) - 1
        first, last = first[inside[first]], last[inside[first]]
        twice = np.zeros(len(first), dtype=bool)
        for i in range(0, len(first), 4096):
            a, b = first[i : i + 4096], last[i : i + 4096]
            gram, step = least[a][:, None], np.arange(width)
            left = a + (grams[a[:, None] + step] == gram).argmax(1)
            right = b + width - 1 - (grams[(b + width - 1)[:, None] - step] == gram).argmax(1)
            twice[i : i + 4096] = left != right
        yield Segments(base, first, last, least[first], run_hashes(sums, first, last + length) ^ COVER, twice, sums, size)


def _mixed(s: Segments, answers: Answers) -> np.ndarray:
    """Segments in buckets that also hold other covers."""
    return answers.of(s.gram) > answers.of(s.cover)


def remove_repeats(docs: DataFrame, length: int = 400, rounds: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the id column, n_bytes, removed (start and end of each maximal run) and kept (bytes).

    A byte goes if any string of ``length`` UTF-8 bytes that covers it also starts anywhere else, in the same document
    included. Strings are judged on the input and never span two documents. A null text is empty; a repeated row loses
    every string, as its copy has the same. The buckets are refined in ``rounds``, from q-grams of ``length / 2 ** rounds`` bytes:
    each round costs a shuffle of the identifiers, which pays where many suffixes agree for a while but not for ``length`` bytes.
    """
    size = length >> rounds
    if rounds < 1 or size < 2 or size << rounds != length:
        raise ValueError("length must be at least 2 and a whole number of bytes after halving it once a round")
    docs = stored(docs)
    text = F.coalesce(F.col(text_col), F.lit(""))
    in_slice, bits = slicing(docs, F.octet_length(text), 0.05)
    rows = docs.select(in_slice.alias("slice"), text.alias("content"), F.col(id_col))

    def entries(column: pa.Array) -> Iterator[np.ndarray]:
        for _, data, offsets in pieces(column, PIECE):
            for s in segments(data, offsets, length, size):
                yield np.concatenate((s.gram, s.gram[s.twice], s.cover))

    covers = count_keys(send_keys(rows.select("slice", "content"), entries, bits, False), False)

    # Every pass groups the same columns of the texts, so Spark shuffles them once.
    def answered(buckets: DataFrame | None) -> DataFrame:
        every = covers.withColumn("refined", F.lit(False))
        return every.unionByName(buckets.withColumn("refined", F.lit(True))) if buckets else every

    def parted(right: pa.Table, short: bool) -> tuple[Answers, Answers]:
        """Counts of q-grams and covers, and of the buckets that the round before refined."""
        return (Answers(right.filter(pc.invert(right["refined"])).select(NAMES), bits, False),
                Answers(right.filter(right["refined"]).select(NAMES), bits, short))

    def refined(earlier: DataFrame | None, known: int) -> DataFrame:
        """Counts of the buckets by ``known`` bytes of all suffixes that were not alone in the round before."""
        # Before the last round a few shared identifiers only keep a suffix longer, so half of their bits do.
        first, short = earlier is None, known < length

        def refine(left: pa.Table, right: pa.Table) -> pa.Table:
            (of_covers, of_buckets), out = parted(right, True), []
            for _, data, offsets in pieces(left["content"], PIECE):
                for s in segments(data, offsets, length, size):
                    starts = s.starts(_mixed(s, of_covers))
                    if not first:
                        starts = starts[of_buckets.of(s.buckets(starts, known // 2)) > 1]
                    if len(starts):
                        out.append(blocks(left["slice"][0].as_py(), s.buckets(starts, known), bits, short))
            empty = pa.schema([("slice", pa.int64()), ("bucket", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())])
            return pa.Table.from_batches(out, empty) if out else empty.empty_table()

        return count_keys(rows.groupBy("slice").cogroup(answered(earlier).groupBy("slice")).applyInArrow(refine, BLOCKS), short)

    strings = None
    for k in range(1, rounds + 1):
        strings = refined(strings, size << k)

    run = StructType([StructField("start", LongType()), StructField("end", LongType())])
    schema = StructType([rows.schema[2], StructField("n_bytes", LongType()), StructField("removed", ArrayType(run)), StructField("kept", BinaryType())])

    def cut(left: pa.Table, right: pa.Table) -> pa.Table:
        of_covers, of_strings = parted(right, False)
        sizes, removed, kept = [], [], []
        for _, data, offsets in pieces(left["content"], PIECE):
            change = np.zeros(len(data) + 1, np.int32)
            for s in segments(data, offsets, length, size):
                whole = of_covers.of(s.cover) > 1
                single = s.starts(_mixed(s, of_covers) & ~whole)
                single = single[of_strings.of(s.buckets(single, length)) > 1]
                np.add.at(change, s.base + np.concatenate((s.first[whole], single)), 1)
                np.add.at(change, s.base + length + np.concatenate((s.last[whole], single)), -1)
            gone = np.cumsum(change[:-1]) > 0
            for a, b in zip(offsets[:-1], offsets[1:]):
                edges = np.flatnonzero(np.diff(gone[a:b], prepend=False, append=False))
                sizes.append(int(b - a))
                removed.append([{"start": int(x), "end": int(y)} for x, y in zip(edges[::2], edges[1::2])])
                kept.append(data[a:b][~gone[a:b]].tobytes())
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.Table.from_arrays([left[id_col], pa.array(sizes, pa.int64()), pa.array(removed, kind), pa.array(kept, pa.binary())], names=schema.names)

    return rows.groupBy("slice").cogroup(answered(strings).groupBy("slice")).applyInArrow(cut, schema)
