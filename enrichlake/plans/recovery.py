"""A second chance for quarantined records: read with the English field aliases, those that pass are merged into bronze."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.bronze import bronze_upsert
from ..operators.records import rejected, resolve_aliases, typed_valid, with_reasons
from ..schemas import BRONZE, JOB_FIELDS, KEY
from ..sources.feed import arrival_seq
from ..sources.tables import materialize, write_table
from .cycles import quarantine, write_with_actions


@dataclass
class Recovery:
    """``outcomes`` has one row per quarantined record; ``bronze`` is the table with the recovered ones."""

    outcomes: DataFrame
    bronze: DataFrame
    counts: dict


def recover_rejected_records(checked: DataFrame, bronze: DataFrame, now, out: str) -> Recovery:
    """Read the rejected records of ``checked`` again and apply each key's newest state to ``bronze``.

    Of the records that now pass, a key's candidate is the one updated last at the source (NULL is earliest; ties: last in
    arrival order). It is inserted if bronze lacks the key, and updates bronze if it is strictly newer than the stored state.
    Every record ends as 'inserted', 'updated', 'superseded' (passes, but another state stands) or 'rejected'; the last stay
    in quarantine, with the reasons of the second reading.
    """
    meta = ["fetch_id", "batch_id", "fetched_at", "pos"]
    again = resolve_aliases(rejected(checked).select(*meta, F.col("payload_original").alias("record")))
    again = materialize(with_reasons(again.select(*meta, *JOB_FIELDS, F.col("record").alias("payload_original"))))
    quarantine(again, f"{out}/quarantine")

    passed = typed_valid(again)
    newest = F.struct("data_atualizacao", arrival_seq().alias("arrival"))
    record = F.struct(*[c for c in passed.columns if c != KEY])
    chosen = passed.groupBy(KEY).agg(F.max_by(record, newest).alias("record")).select(KEY, "record.*")
    held = bronze.select(KEY, F.col("data_atualizacao").alias("held"), F.lit(True).alias("present"))
    newer = F.coalesce(F.col("data_atualizacao") > F.col("held"), F.lit(False))
    action = F.when(F.col("present").isNull(), F.lit("inserted")).when(newer, F.lit("updated"))
    applied = materialize(chosen.join(held, KEY, "left").withColumn("outcome", action).where("outcome is not null").drop("held", "present"))

    new_bronze, counts = write_with_actions(bronze_upsert(bronze, applied.drop("outcome"), now), f"{out}/bronze", BRONZE, "recovery")
    known = applied.select("fetch_id", "pos", "outcome")
    merged = passed.select("fetch_id", "pos", KEY).join(known, ["fetch_id", "pos"], "left").fillna("superseded", ["outcome"])
    failed = rejected(again).select("fetch_id", "pos", F.lit(None).cast("string").alias(KEY), F.lit("rejected").alias("outcome"))
    write_table(merged.unionByName(failed), f"{out}/outcomes")
    return Recovery(bronze.sparkSession.read.parquet(f"{out}/outcomes"), new_bronze, counts)
