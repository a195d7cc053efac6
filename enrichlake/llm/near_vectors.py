"""Groups of embeddings whose cosine reaches a bound, by counting collisions of one-dimensional projections.

1. Equal vectors are one node, with the number of its rows.
2. Vectors are projected on many random directions. In every projection, each vector has a window around itself; another
   one inside it is a collision. Vectors close to each other collide in nearly all projections, others in few: only pairs
   with enough collisions are verified by their cosine.
3. Counting for every pair would grow with the square of the table. So the table is also sorted into cells: each of several
   tables cuts a few projections at their medians, and pairs are counted where they share a cell. The number of projections
   that make a cell follows the number of nodes, so that a cell keeps to a few hundred of them.

The number of tables and the count that a pair needs are calibrated on pairs made for this, exactly as far apart as the
bound allows: each step finds ``recall`` of them. Closer pairs are found more surely.

A cell with many nodes is cut into parts, and each task compares two parts. It returns one row per node, its number of links
and the smallest node it reaches there, never the pairs. A pair that meets in several tables counts in the first of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import components
from .text import written
from .vectors import common_length, matrix

CELL = 200
PART = 1000
SAMPLE = 4000
WINDOWS = 24
PORTION = 1 << 14


@dataclass(frozen=True)
class Index:
    """``directions`` and ``medians`` of ``tables`` times ``bits`` projections; ``windows`` are the directions of the counts."""

    directions: np.ndarray
    medians: np.ndarray
    tables: int
    windows: np.ndarray
    reach: float
    collisions: int

    def cells(self, x: np.ndarray) -> np.ndarray:
        """Number of each vector's cell in every table."""
        bits = len(self.medians) // self.tables
        above = (x @ self.directions.T > self.medians).reshape(len(x), self.tables, bits)
        return above @ (1 << np.arange(bits, dtype=np.int64)) + (np.arange(self.tables, dtype=np.int64) << bits)


def fit_index(x: np.ndarray, nodes: int, least: float, recall: float = 0.999, seed: int = 5) -> Index:
    """An index for ``nodes`` unit vectors, calibrated on a sample ``x`` of them."""
    rng = np.random.default_rng(seed)
    d = x.shape[1]
    bits = max(0, int(np.ceil(np.log2(nodes / CELL))))
    base = x[np.arange(SAMPLE) % len(x)]
    aside = rng.normal(size=base.shape)
    aside -= (aside * base).sum(1, keepdims=True) * base
    partner = least * base + np.sqrt(1 - least**2) * aside / np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-300)

    directions, medians, met = [], [], np.zeros(SAMPLE, bool)
    while not directions or met.mean() < recall:
        a = rng.normal(size=(bits, d))
        cut = np.median(x @ a.T, axis=0)
        met |= ((base @ a.T > cut) == (partner @ a.T > cut)).all(1)
        directions.append(a)
        medians.append(cut)
    windows = rng.normal(size=(WINDOWS, d))
    reach = 2 * np.sqrt(2 - 2 * least)
    counts = np.sort((np.abs((base - partner) @ windows.T) <= reach).sum(1))
    return Index(np.concatenate(directions), np.concatenate(medians), len(directions), windows, reach, int(counts[int((1 - recall) * SAMPLE)]))


def _unit_vectors(rows: DataFrame, length: int) -> DataFrame:
    """(id, same, vector) of ``rows`` (id, vector): vectors of length one with a digest; null where a vector has no direction."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits, x = matrix(batch.column(1), length)
            x = x / np.maximum(np.abs(x).max(1, keepdims=True, initial=0), 1e-300)  # squares neither overflow nor vanish
            norm = np.linalg.norm(x, axis=1)
            fits, x = fits[norm > 0], x[norm > 0] / norm[norm > 0, None] + 0.0
            packed: list = [None] * len(batch)
            for i, v in zip(fits, x):
                packed[i] = v.tobytes()
            same = [p and blake2b(p, digest_size=16).digest() for p in packed]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(same, pa.binary()), pa.array(packed, pa.binary())], names=["id", "same", "vector"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, same binary, vector binary")


def _pairs(x: np.ndarray, part: np.ndarray, index: Index, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i, j) of the vectors, i before j and of another part if there are two, that collide enough and have the cosine."""
    count = np.zeros((len(x), len(x)), np.int8)
    for p in (x @ index.windows.T).T:
        count += np.abs(p[:, None] - p) <= index.reach
    enough = np.triu(count >= index.collisions, 1)
    if part.min() != part.max():
        enough &= part[:, None] != part
    i, j = np.nonzero(enough)
    good = np.zeros(len(i), bool)
    for s in range(0, len(i), PORTION):
        e = s + PORTION
        good[s:e] = np.einsum("ij,ij->i", x[i[s:e]], x[j[s:e]]) >= least
    return i[good], j[good]


def _links(nodes: DataFrame, index: Index, least: float) -> DataFrame:
    """(node, links, reached) for every cell in which a node has links: its links to rows of other nodes, counted once in all."""
    shared = nodes.sparkSession.sparkContext.broadcast(index)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                cells = shared.value.cells(np.frombuffer(b"".join(batch.column(2).to_pylist())).reshape(len(batch), -1))
                lists = pa.ListArray.from_arrays(np.arange(len(cells) + 1, dtype=np.int32) * cells.shape[1], cells.ravel())
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=["node", "copies", "vector", "cells"])

    placed = written(nodes.select("node", "copies", "vector").mapInArrow(place, "node bigint, copies bigint, vector binary, cells array<bigint>"), "cells")
    sizes = placed.select(F.explode("cells").alias("cell")).groupBy("cell").count()
    large = sizes.where(F.col("count") > PART).select("cell", F.ceil(F.col("count") / PART).alias("parts"))
    entries = placed.select("*", F.explode("cells").alias("cell")).join(large, "cell", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    part = F.pmod(F.xxhash64("node"), "parts")
    faced = entries.withColumn("part", part).select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))

    def compare(table: pa.Table) -> pa.Table:
        node, copies, part = (table[c].to_numpy() for c in ("node", "copies", "part"))
        i, j = _pairs(np.frombuffer(b"".join(table["vector"].to_pylist())).reshape(len(node), -1), part, shared.value, least)
        cells, here = table["cells"].combine_chunks().flatten().to_numpy().reshape(len(node), -1), table["cell"][0].as_py()
        before = cells[:, : int(np.flatnonzero(cells[0] == here)[0])]
        new = np.concatenate([np.zeros(0, bool), *[~(before[i[s : s + PORTION]] == before[j[s : s + PORTION]]).any(1) for s in range(0, len(i), PORTION)]])
        links = np.bincount(i[new], copies[j[new]], len(node)) + np.bincount(j[new], copies[i[new]], len(node))
        reached, last = node.copy(), None
        while last is None or (reached != last).any():
            last = reached.copy()
            np.minimum.at(reached, i, last[j])
            np.minimum.at(reached, j, last[i])
        linked = np.union1d(i, j)
        return pa.Table.from_arrays([pa.array(node[linked]), pa.array(links[linked].astype(np.int64)), pa.array(reached[linked])],
                                    names=["node", "links", "reached"])

    return faced.groupBy("cell", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")).applyInArrow(
        compare, "node bigint, links bigint, reached bigint")


def find_groups(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least: float = 0.95) -> DataFrame:
    """(id, n_links, first_id, kept) for every row: how many others have a cosine of ``least`` or more with it, and its group.

    ``first_id`` is the smallest id that links lead to, ``kept`` whether it is the row's own. Rows link with nothing if their
    vector is null, zero, has null or non-finite entries, or another length than most. Repeated rows link with each other.
    """
    if not 0 < least < 1:
        raise ValueError("least must be between 0 and 1")
    rows = rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    units = written(_unit_vectors(rows, common_length(rows, "vector")), "unit-vectors")
    nodes = written(units.where("same is not null").groupBy("same").agg(
        F.min("id").alias("least"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector"))
        .withColumn("node", F.monotonically_increasing_id()), "vectors")
    n = nodes.count()
    if not n:
        return units.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("first_id"), F.lit(True).alias("kept"))
    sample = nodes.select("same", "vector").orderBy("same").limit(SAMPLE).collect()  # digests are in no order of the vectors
    index = fit_index(np.frombuffer(b"".join(r.vector for r in sample)).reshape(len(sample), -1), n, least)
    found = written(_links(nodes, index, least), "vector-links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = written(components(found.select(F.col("node").alias("a"), F.col("reached").alias("b"))), "vector-groups")
    known = nodes.select("same", "node", "least", "copies").join(links, "node", "left").join(groups, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    first = known.groupBy("component").agg(F.min("least").alias("first_id"))
    named = known.join(first, "component").select("same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "first_id")
    return units.join(named, "same", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.when(F.col("n_links").isNull(), F.col("id")).otherwise(F.col("first_id")).alias("first_id")
    ).withColumn("kept", F.col("id").eqNullSafe(F.col("first_id")))
