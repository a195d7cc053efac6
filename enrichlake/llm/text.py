"""Vectorised word hashing over Arrow string columns, and row addresses of stored tables.

A word is a maximal run of bytes other than the six ASCII blanks (space and 9 to 13); A-Z are hashed
as a-z. Words of many texts are hashed together with numpy prefix sums, in pieces of about a megabyte,
so memory does not grow with the length of a text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import new_output_folder

PIECE = 1 << 20
BASE = 0x9E3779B97F4A7C13
BLANK = np.zeros(256, dtype=bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
FOLDED = CODES.copy()
FOLDED[65:91] = CODES[97:123]


class _Powers:
    """Powers of the hash base and of its inverse modulo 2^64, extended when a longer run needs them."""

    up = down = np.ones(1, dtype=np.uint64)

    @classmethod
    def get(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, PIECE + 1)
            steps = [np.full(size, b % 2**64, dtype=np.uint64) for b in (BASE, pow(BASE, -1, 2**64))]
            for s in steps:
                s[0] = 1
            cls.up, cls.down = (np.cumprod(s) for s in steps)
        return cls.up[:n], cls.down[:n]


def prefix_sums(data: np.ndarray, codes: np.ndarray = CODES) -> np.ndarray:
    """Sums from which ``run_hashes`` reads the hash of any run of ``data`` in constant time."""
    up, _ = _Powers.get(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(codes[data] * up, out=sums[1:])
    return sums


def run_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the runs ``[start, end)``; equal runs have equal hashes wherever they lie."""
    _, down = _Powers.get(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts])


def buffers(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """(UTF-8 bytes of all texts, offsets of each text in them); a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word in order, offsets of each text's words)."""
    solid = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(BLANK[data], out=solid[1:-1])
    begins = solid[1:] & ~solid[:-1]
    ends = solid[:-1] & ~solid[1:]
    inner = offsets[1:-1]
    cut = inner[solid[inner] & solid[inner + 1]]  # a text ends and the next begins without a blank between
    begins[cut] = ends[cut] = True
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends)
    hashes = np.empty(len(begins), dtype=np.uint64)
    i = 0
    while i < len(begins):
        j = max(i + 1, int(np.searchsorted(ends, begins[i] + PIECE, "right")))
        base = begins[i]
        sums = prefix_sums(data[base : ends[j - 1]], FOLDED)
        hashes[i:j] = run_hashes(sums, begins[i:j] - base, ends[i:j] - base)
        i = j
    return hashes, np.searchsorted(begins, offsets)


def pieces(column: pa.Array | pa.ChunkedArray, size: int = 4 * PIECE):
    """Yield (first row, bytes, offsets) of runs of texts holding about ``size`` bytes; a longer text is alone."""
    data, offsets = buffers(column)
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, "right")) - 1)
        yield i, data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
        i = j


def stored(docs: DataFrame) -> DataFrame:
    """``docs`` as a scan of Parquet files, whose rows have lasting addresses (``_metadata``).

    Anything but a plain scan is first written to the cluster's shared folder.
    """
    try:
        docs.select("_metadata.row_index")
        return docs
    except AnalysisException:
        path = new_output_folder(docs.sparkSession, "rows")
        docs.write.parquet(path)
        return docs.sparkSession.read.parquet(path)


def address():
    """(file, row in the file): an identity of a stored row that repeated or null keys cannot blur."""
    return F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back: computed once, whatever reads it and whoever is lost."""
    path = new_output_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Rows of the stored table ``docs`` whose address is not in ``dropped.at``, with the columns of ``docs``."""
    rows = docs.select(F.struct("*").alias("doc"), address().alias("at"))
    return rows.join(dropped.select("at").hint("shuffle_hash"), "at", "left_anti").select("doc.*")
