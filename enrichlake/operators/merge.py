"""Keyed merge of a change set into a table, and a size-checked broadcast.

A merge never shuffles the big table when the change set is small: the change set is broadcast
(after its row count is checked against a bound) and the table is joined to it map-side; new keys
are found by a semi-join of the table's key column against the broadcast keys. Beyond the bound the
merge is one shuffled full outer join, which is correct at any size.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ..sources.tables import materialize

# Change sets up to this many rows and this many bytes are broadcast to the executors.
DEFAULT_BROADCAST_ROWS = 200_000
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024

CHANGE_PREFIX = "c_"


def _approx_bytes(df: DataFrame):
    """Per-row size estimate: string and binary lengths, the JSON length of nested values, and
    8 bytes for every other column."""
    parts = []
    for field in df.schema.fields:
        kind = field.dataType.typeName()
        if kind in ("string", "binary"):
            parts.append(F.coalesce(F.octet_length(F.col(field.name)), F.lit(0)))
        elif kind in ("struct", "array", "map"):
            parts.append(F.coalesce(F.octet_length(F.to_json(F.col(field.name))), F.lit(0)))
        else:
            parts.append(F.lit(8))
    total = parts[0] if parts else F.lit(0)
    for p in parts[1:]:
        total = total + p
    return total.cast("long")


def has_at_most(df: DataFrame, max_rows: int, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows and about ``max_bytes`` bytes.

    One aggregate: every task sends its count and byte total, never rows.
    """
    row = df.agg(*_size(df)).collect()[0]
    return row["n"] <= max_rows and (row["b"] or 0) <= max_bytes


def _size(df: DataFrame) -> list[Column]:
    return [F.count(F.lit(1)).alias("n"), F.sum(_approx_bytes(df)).alias("b")]


def materialize_sized(df: DataFrame, max_rows: int, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> tuple[DataFrame, bool]:
    """``df`` materialised, and whether it is as small as ``has_at_most`` asks, measured while it is written."""
    size = Observation()
    stored = materialize(df.observe(size, *_size(df)))
    found = size.get
    return stored, found["n"] <= max_rows and (found["b"] or 0) <= max_bytes


def changed(name: str) -> Column:
    """A column of the change set inside a merge expression."""
    return F.col(CHANGE_PREFIX + name)


def upsert(
    target: DataFrame,
    changes: DataFrame,
    key: str,
    on_match: Mapping[str, Column],
    on_insert: Mapping[str, Column],
    columns: list[str],
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Merge ``changes`` (one row per key) into ``target``.

    ``on_match`` gives new values for columns of matched rows (unlisted columns keep the target's
    value); ``on_insert`` gives every column of a row for a new key. Both refer to change columns
    through ``changed(name)`` and to target columns by name. The result has ``columns`` plus
    ``_action``: 'insert', 'update', or NULL for untouched rows.
    """
    # The change set is read more than once: materialise it in the shared checkpoint folder instead
    # of recomputing its parse and aggregation.
    changes, few = materialize_sized(changes, max_broadcast_rows)
    change_cols = [c for c in changes.columns if c != key]
    prefixed = changes.select(
        key, *[F.col(c).alias(CHANGE_PREFIX + c) for c in change_cols], F.lit(True).alias("_hit")
    )
    insert_exprs = [on_insert.get(c, F.lit(None)).alias(c) if c != key else F.col(key) for c in columns]

    if few:
        small = F.broadcast(prefixed)
        updated = target.join(small, key, "left").select(
            *[
                (F.when(F.col("_hit"), on_match[c]).otherwise(F.col(c)) if c in on_match else F.col(c)).alias(c)
                for c in columns
            ],
            F.when(F.col("_hit"), F.lit("update")).alias("_action"),
        )
        existing = target.select(key).join(F.broadcast(changes.select(key)), key, "left_semi")
        inserted = prefixed.join(existing, key, "left_anti").select(*insert_exprs, F.lit("insert").alias("_action"))
        return updated.unionByName(inserted)

    marked = target.withColumn("_present", F.lit(True))
    joined = marked.join(prefixed, key, "full")
    hit, present = F.col("_hit").isNotNull(), F.col("_present").isNotNull()
    out = []
    for c, ins in zip(columns, insert_exprs):
        if c == key:
            out.append(F.col(key))
            continue
        match_value = on_match.get(c, F.col(c))
        out.append(F.when(hit & present, match_value).when(hit, ins).otherwise(F.col(c)).alias(c))
    action = F.when(hit & present, F.lit("update")).when(hit, F.lit("insert"))
    return joined.select(*out, action.alias("_action"))
