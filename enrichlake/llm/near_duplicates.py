"""Exact similarity join of documents by the Jaccard index of their word n-grams, as connected groups.

1. Shingles are counted over the whole table. Only texts with at least three quarters of their shingles elsewhere can
   have a partner; of equal sets one is kept. Both are repeated on what remains.
2. Each set orders its shingles from rare to common. Two similar sets share one of their first few shingles, and two
   of one more (the prefix principle). Small sets are entered under every pair of those, a fixed-size subset that few
   other sets have; large sets, whose pairs would be too many, under single shingles, whose lists are scanned. The size
   that parts them minimises the keys of both kinds: by step 3, each is written once and costs one comparison.
3. Sets under one key share that key's hub, its smallest set. Sets are compared with their hubs. Where a hub's sets are
   then not all connected, those outside its largest component are compared with all others, block by block.

So a group of thousands of near copies costs about one comparison each, yet no link that connects two groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from .components import components
from .shared_keys import Answers, count_keys, send_keys, slicing
from .text import address, mix, pieces, stored, without, word_hashes, written

WORDS = 5
BLOCK = 200
BLOCK_BYTES = 2 << 20
STEP = np.uint64(0xD1342543DE82EF95)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The set of hashed 5-word shingles of each text, sorted; shorter texts have one of all their words."""
    for _, data, offsets in pieces(column, 1 << 20):
        words, starts = word_hashes(data, offsets)
        n = max(0, len(words) - WORDS + 1)
        runs = np.zeros(n, np.uint64)
        for k in range(WORDS):
            runs = runs * STEP + words[k : k + n]
        runs = mix(runs)
        for a, b in zip(starts[:-1], starts[1:]):
            if b - a >= WORDS:
                yield np.unique(runs[a : b - WORDS + 1])
            elif b > a:
                h = np.full(1, b - a, np.uint64)
                for w in words[a:b]:
                    h = h * STEP + w
                yield mix(mix(h))
            else:
                yield words[:0]


def packed_sets(column: pa.Array) -> Iterator[np.ndarray]:
    return (np.frombuffer(x, "<u8") for x in column.to_pylist())


def joined(sets) -> callable:
    """The sets of a column as portions of a few hundred thousand keys."""
    def keys_of(column: pa.Array) -> Iterator[np.ndarray]:
        held, n = [], 0
        for s in sets(column):
            held.append(s)
            n += len(s)
            if n > 1 << 20:
                yield np.concatenate(held)
                held, n = [], 0
        if held:
            yield np.concatenate(held)

    return keys_of


def needed(n, percent: int):
    """Least overlap of a set of ``n`` with any similar set."""
    return -(-n * percent // 100)


def _with_counts(rows: DataFrame, size: Column, keys_per_byte: float, sets, of_row, schema: str) -> DataFrame:
    """Count the keys of ``rows`` (stored: content and others), then apply ``of_row(set, counts)`` to every row.

    ``of_row`` gives the values that follow the row's own columns in ``schema``; a row for which it gives none goes.
    """
    in_slice, bits = slicing(rows, size, keys_per_byte)
    cut = rows.select(in_slice.alias("slice"), "content")
    answers = count_keys(send_keys(cut, joined(sets), bits, True), True)
    whole = rows.select(in_slice.alias("slice"), *[c for c in rows.columns if c != "content"], "content")
    added = StructType.fromDDL(schema)
    kinds = to_arrow_schema(added)

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        counts = Answers(right, bits, True)
        content = left["content"].combine_chunks()
        content = pa.concat_arrays(content.chunks) if isinstance(content, pa.ChunkedArray) else content
        found = [(i, v) for i, s in enumerate(sets(content)) if (v := of_row(s, counts.of(s))) is not None]
        own = left.drop_columns(["slice", "content"]).take(pa.array([i for i, _ in found], pa.int64()))
        new = [pa.array([v[k] for _, v in found], kind.type) for k, kind in enumerate(kinds)]
        return pa.Table.from_arrays([*own.columns, *new], names=[*own.column_names, *kinds.names])

    out = StructType([*whole.drop("slice", "content").schema, *added])
    return whole.groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(run, out)


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common)


def _part_sizes(sets: DataFrame, percent: int) -> int:
    """Largest size of a small set: the boundary with the least keys, each of which is written and scanned once."""
    level = F.floor(F.log(1.1, F.col("n")))
    cost = sets.groupBy(level.alias("level")).agg(
        F.max("n").alias("n"), F.sum(F.size("head") * (F.size("head") - 1) / 2).alias("pairs"),
        F.sum("single").alias("singles")).orderBy("level").collect()
    options = [0, *[r.n for r in cost]]
    return min(options, key=lambda x: sum(r.pairs for r in cost if r.n <= x) + sum(r.singles for r in cost if 100 * r.n > percent * x))


def link_sets(sets: DataFrame, percent: int) -> DataFrame:
    """(node, component) of all sets in ``sets`` (node, n, shared, head, single, items) that have a link."""
    border = _part_sizes(sets, percent)
    head = F.col("head")
    singles = F.when(100 * F.col("n") > percent * border, F.slice(head, F.lit(1), F.col("single"))).otherwise(F.array().cast("array<bigint>"))
    pairs = F.when(F.col("n") <= border, F.flatten(F.transform(head, lambda a, i: F.transform(
        F.slice(head, i + 2, F.size(head)), lambda b: F.xxhash64(a, b))))).otherwise(F.array().cast("array<bigint>"))
    entries = written(sets.select("node", F.explode(F.concat(singles, pairs)).alias("key")), "keys")
    hubs = entries.groupBy("key").agg(F.min("node").alias("hub"), F.count(F.lit(1)).alias("size")).where("size > 1").drop("size")
    under = written(entries.join(hubs, "key").select("hub", "node").distinct(), "hubs")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            same = [similar(np.frombuffer(x, "<u8"), np.frombuffer(y, "<u8"), percent) for x, y in zip(b["x"], b["y"])]
            yield b.loc[same, ["a", "b"]]

    def reaches(n: Column, shared: Column, m: Column, others: Column) -> Column:
        """Whether the shingles that both sets share with any other could be enough."""
        most = F.least(shared, others)
        return 100 * most >= percent * (n + m - most)

    own = sets.select("node", "n", "shared", "items")
    hub = own.select(F.col("node").alias("hub"), F.col("n").alias("m"), F.col("shared").alias("others"), F.col("items").alias("y"))
    first = written(under.where("hub <> node").join(own, "node").join(hub, "hub")
                    .where(reaches(F.col("n"), F.col("shared"), F.col("m"), F.col("others")))
                    .select(F.col("node").alias("a"), F.col("hub").alias("b"), F.col("items").alias("x"), "y")
                    .mapInPandas(compare, "a bigint, b bigint"), "links")
    groups = written(components(first), "groups")

    # Where a hub's sets are in several components, compare those outside the largest with all.
    placed = under.join(groups, "node", "left").join(own.select("node", "n"), "node").select("hub", "node", "n", F.coalesce("component", "node").alias("component"))
    sizes = placed.groupBy("hub", "component").agg(F.count(F.lit(1)).alias("k"), F.sum("n").alias("n"))
    many = F.greatest(F.sum("k") / BLOCK, 8 * F.sum("n") / BLOCK_BYTES)
    split = sizes.groupBy("hub").agg(F.max_by("component", F.struct("k", "component")).alias("main"), F.ceil(many).alias("blocks"),
                                     F.count(F.lit(1)).alias("parts")).where("parts > 1")
    member = F.struct("node", "component", "shared", "items")
    packs = written(placed.drop("n").join(split, "hub").join(own, "node")
                    .groupBy("hub", (F.col("component") == F.col("main")).alias("inner"), F.pmod(F.xxhash64("node"), "blocks").alias("block"))
                    .agg(F.collect_list(member).alias("sets")), "blocks")
    # Blocks are paired by name first, so the pairs of a large hub spread over many tasks before any set follows.
    name = F.xxhash64("hub", "inner", "block")
    names = packs.select("hub", "inner", "block", name.alias("name"))
    left = names.where(~F.col("inner")).select("hub", F.col("block").alias("at"), F.col("name").alias("left"))
    pairs = left.join(names, "hub").where(F.col("inner") | (F.col("at") <= F.col("block"))).select("left", F.col("name").alias("right"))
    sets_of = packs.select(name.alias("name"), "sets")
    facing = (pairs.join(sets_of.select(F.col("name").alias("left"), F.col("sets").alias("x")), "left")
              .join(sets_of.select(F.col("name").alias("right"), F.col("sets").alias("y")), "right").select("x", "y"))

    def compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                xs, ys = batch.column(0)[i].as_py(), batch.column(1)[i].as_py()
                items = [np.frombuffer(y["items"], "<u8") for y in ys]
                sizes, every = np.array([len(s) for s in items]), np.concatenate(items)
                owner = np.repeat(np.arange(len(ys)), sizes)
                where, shared = np.array([y["component"] for y in ys]), np.array([y["shared"] for y in ys])
                links = []
                for x in xs:
                    mine = np.frombuffer(x["items"], "<u8")
                    most = np.minimum(shared, x["shared"])
                    if not ((where != x["component"]) & (100 * most >= percent * (len(mine) + sizes - most))).any():
                        continue
                    at = np.minimum(np.searchsorted(mine, every), len(mine) - 1)
                    common = np.bincount(owner[mine[at] == every], minlength=len(ys))
                    good = np.flatnonzero((where != x["component"]) & (100 * common >= percent * (len(mine) + sizes - common)))
                    links += [(x["node"], ys[k]["node"]) for k in good[np.unique(where[good], return_index=True)[1]]]
                yield pa.RecordBatch.from_arrays([pa.array([a for a, _ in links], pa.int64()), pa.array([b for _, b in links], pa.int64())], names=["a", "b"])

    more = facing.mapInArrow(compare_blocks, "a bigint, b bigint")
    return components(more.unionByName(groups.select(F.col("node").alias("a"), F.col("component").alias("b"))))


def find_groups(docs: DataFrame, percent: int = 75, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """(``docs`` as a stored scan, one row per row of it: at, id, n_shingles, first_id, group).

    Two documents link when their shingle sets overlap by ``percent`` of their union or more; ``first_id`` is the
    smallest id reachable by links and ``group`` numbers the groups (null: surely alone). Null and empty texts have no
    shingles and link with nothing. Repeated rows are in one group.
    """
    if not 50 < percent <= 100:
        raise ValueError("percent must be over 50, at most 100")
    docs = stored(docs)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(address().alias("at"), F.col(id_col).alias("id"), text.alias("content"))

    def first_look(s: np.ndarray, counts: np.ndarray):
        if not len(s) or 100 * (counts > 1).sum() < percent * len(s):
            return len(s), None, None
        raw = s.astype("<u8").tobytes()
        return len(s), blake2b(raw, digest_size=16).digest(), raw

    looked = written(_with_counts(rows, F.octet_length("content"), 0.17, shingle_sets, first_look,
                                  "n_shingles int, set_key binary, items binary"), "shingles")
    distinct = written(looked.where("set_key is not null").groupBy("set_key").agg(
        F.min("id").alias("least"), F.first("items").alias("content")).withColumn("node", F.monotonically_increasing_id()), "sets")

    def order(s: np.ndarray, counts: np.ndarray):
        shared = int((counts > 1).sum())
        if 100 * shared < percent * len(s):
            return None
        up = np.lexsort((s, counts))
        length = len(s) - needed(len(s), percent) + 1
        head = up[: length + 1]
        head = head[counts[head] > 1]
        single = int((counts[up[:length]] > 1).sum())
        return len(s), shared, s[head].astype(np.int64).tolist(), single, s.astype("<u8").tobytes()

    sets = written(_with_counts(distinct.select("node", "content"), F.octet_length("content"), 0.125, packed_sets, order,
                                "n int, shared int, head array<bigint>, single int, items binary"), "ordered-sets")
    linked = written(link_sets(sets, percent), "components")
    placed = distinct.select("set_key", "node", "least").join(linked, "node", "left").withColumn("group", F.coalesce("component", "node"))
    least = placed.groupBy("group").agg(F.min("least").alias("first_id"))
    named = placed.select("set_key", "group").join(least, "group")
    out = ["at", "id", "n_shingles", "first_id", "group"]
    alone = looked.where("set_key is null").select("at", "id", "n_shingles", F.col("id").alias("first_id"), F.lit(None).cast("long").alias("group"))
    return docs, looked.where("set_key is not null").join(named, "set_key").select(out).unionByName(alone)


def keep_one(docs: DataFrame, **options) -> DataFrame:
    """One row of each group, that with the smallest id, with the columns of ``docs``."""
    docs, rows = find_groups(docs, **options)
    rows = written(rows.where("group is not null").select("at", "id", "group"), "near-duplicates")
    rank = F.struct(F.col("id").isNull().alias("no_id"), "id", "at")
    stays = rows.groupBy("group").agg(F.min(rank)["at"].alias("stays"))
    return without(docs, rows.join(stays, "group").where("at <> stays"))
