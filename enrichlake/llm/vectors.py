"""Helpers for tables of embedding vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    def finite(c: Column) -> Column:
        c = c.cast("double")
        return F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False))

    return F.coalesce(F.forall(vector, finite), F.lit(False))


def common_length(rows: DataFrame, vector: str) -> int:
    """Number of entries that most vectors of ``rows`` have (the larger one of two as common); 0 without vectors."""
    sizes = rows.where(F.col(vector).isNotNull()).groupBy(F.size(vector).alias("length")).count()
    top = sizes.orderBy(F.desc("count"), F.desc("length")).first()
    return top["length"] if top else 0


def matrix(column: pa.Array | pa.ChunkedArray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(numbers of the rows whose vectors have ``length`` finite entries, these vectors as a matrix of doubles)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    fits = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(column), length), False).to_numpy(zero_copy_only=False))
    entries = column.take(pa.array(fits)).flatten().cast(pa.float64(), safe=False)
    table = entries.to_numpy(zero_copy_only=False).reshape(len(fits), length)
    good = np.isfinite(table).all(1)
    return (fits, table) if good.all() else (fits[good], table[good])
