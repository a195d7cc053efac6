"""One fetch cycle end to end, in each of the three modes, plus promotion, repair and rebuild.

A cycle writes every table it changes to a new folder under ``out`` and reads it back before the
next step, which both publishes the step and cuts the lineage. Gold is written before the bronze
promotion flag, so a cycle that dies between the two is replayed without double promotion.
"""

from __future__ import annotations

import logging
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators.analytics import gold_completeness, serving_measures, serving_tables
from ..operators.bronze import bronze_insert_new, bronze_mark_processed, bronze_upsert
from ..operators.gold import (
    apply_changes, gold_backfill, gold_changes, gold_force_complete, gold_repair, gold_upsert_event_time, gold_upsert_load_time,
)
from ..operators.listing import latest_gold_sample, recent_bronze_preview
from ..operators.records import parse_feed, rejected, typed_valid
from ..operators.replay import cycle_facts, replay_cycles
from ..operators.runlog import run_log_rows
from ..schemas import BRONZE, GOLD, KEY, RUN_LOG_COLUMNS
from ..sources.feed import land_feed
from ..sources.tables import materialize, read_table, write_table


LOG = logging.getLogger("enrichlake")


@dataclass
class CycleResult:
    """Tables a cycle left behind, and the counts it reports."""

    gold: DataFrame
    bronze: DataFrame
    counts: dict = field(default_factory=dict)
    extras: dict = field(default_factory=dict)


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


def key_bucket(buckets: int, key: str | Column = KEY) -> Column:
    """Partition of a job's key in a table that is stored by key."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def write_with_actions(df: DataFrame, path: str, schema, name: str, buckets: int | None = None) -> tuple[DataFrame, dict]:
    """Write a merge result without its ``_action`` column and count inserts and updates.

    With ``buckets`` the table is partitioned by ``key_bucket``, and the counts name the partitions written.
    """
    if buckets:
        df = df.withColumn("bucket", key_bucket(buckets)).hint("rebalance", "bucket")
    obs = Observation(name)
    observed = df.observe(
        obs,
        F.count_if(F.col("_action") == "insert").alias("inserted"),
        F.count_if(F.col("_action") == "update").alias("updated"),
        F.count(F.lit(1)).alias("rows"),
        *([F.collect_set("bucket").alias("buckets")] if buckets else []),
    )
    write_table(observed.drop("_action"), path, partition_by=["bucket"] if buckets else None)
    counts = dict(obs.get)
    LOG.info("%s: wrote %s rows to %s (%s inserted, %s updated)", name, counts["rows"], path,
             counts["inserted"], counts["updated"])
    return read_table(_spark(df), path, schema).select(*schema.fieldNames()), counts


def quarantine(checked: DataFrame, path: str) -> int:
    """Write the rejected records, with their reasons, to the cycle's own quarantine folder; a replay replaces it."""
    obs = Observation("quarantine")
    rows = rejected(checked).select("fetch_id", "pos", "batch_id", "payload_original", "reasons")
    write_table(rows.observe(obs, F.count(F.lit(1)).alias("n")), path)
    LOG.info("quarantine: %s rejected records written to %s", obs.get["n"], path)
    return int(obs.get["n"])


def checked_batch(pages: DataFrame, aliases: bool = False, script_only: bool = False) -> DataFrame:
    """Parse and check the batch once, then checkpoint it, so valid and rejected rows share one parse."""
    if script_only:
        pages = pages.where(F.col("fetcher") == "script")
    return materialize(parse_feed(pages, aliases=aliases))


def checked_by_bucket(pages: DataFrame, buckets: int) -> tuple[DataFrame, list[int], int]:
    """``checked_batch``, which of ``buckets`` partitions its valid records belong to, and their number, found in one pass."""
    found = Observation()
    bucket = F.when(F.size("reasons") == 0, key_bucket(buckets, F.lower(KEY)))
    checked = materialize(parse_feed(pages).observe(found, F.collect_set(bucket).alias("buckets"), F.count(bucket).alias("n")))
    return checked, sorted(found.get["buckets"]), found.get["n"]


def refresh_serving_tables(gold: DataFrame, out: str, limit: int = 10) -> DataFrame:
    """Recompute and replace the four dashboard tables from one gold snapshot.

    Returns one row per table written with its row count.
    """
    spark = _spark(gold)
    # One scan of the snapshot; the grouped measures (a few rows per status, bucket and
    # workspace) are checkpointed and every table is finished from them.
    measures = materialize(serving_measures(gold))
    tables = serving_tables(measures, limit)

    def write(name: str, df: DataFrame) -> tuple[str, int]:
        obs = Observation(f"serving_{name}")
        write_table(df.observe(obs, F.count(F.lit(1)).alias("n")), f"{out}/{name}")
        return name, int(obs.get["n"])

    # The four writes are independent small jobs; submit them together.
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        counts = list(pool.map(lambda item: write(*item), tables.items()))
    return spark.createDataFrame(counts, "serving_table string, linhas bigint")


def append_log(logs_path: str, facts: DataFrame) -> None:
    """Append one run-log row per fetch cycle in ``facts``; cycles that the log already has are left out."""
    rows = run_log_rows(facts).select(*RUN_LOG_COLUMNS, "batch_id")
    logged = read_table(_spark(facts), logs_path, rows.schema).select("batch_id")
    write_table(rows.join(logged, "batch_id", "left_anti").select(rows.columns), logs_path, mode="append")


def ingest_feed_to_bronze(pages: DataFrame, bronze: DataFrame, now, out: str) -> CycleResult:
    """Landed pages into bronze: extract, validate, quarantine rejects, last-arrival upsert."""
    checked = checked_batch(pages)
    rejects = quarantine(checked, f"{out}/quarantine")
    new_bronze, counts = write_with_actions(bronze_upsert(bronze, typed_valid(checked), now), f"{out}/bronze", BRONZE, "bronze")
    counts["rejected"] = rejects
    return CycleResult(gold=None, bronze=new_bronze, counts=counts, extras={"checked": checked})


def load_feed_to_bronze(spark: SparkSession, url: str, token: str, bronze: DataFrame, now, out: str, limit: int = 100,
                        batch_id: int = 0) -> CycleResult:
    """Fetch every page of the live feed, land them under ``out``, and merge their records into bronze.

    All pages form one batch that arrived at one time, in page order. A page that can't be fetched fails
    the job before anything is landed or merged, so bronze stays as it was.
    """
    landed = land_feed(spark, url, token, f"{out}/landing", limit, batch_id=batch_id)
    return ingest_feed_to_bronze(landed, bronze, now, out)


def promote_bronze_to_gold(bronze: DataFrame, gold: DataFrame, now, out: str, touched: DataFrame | None = None) -> CycleResult:
    """Event-time gold merge, then every bronze row flagged promoted; gold is written first.

    ``touched`` limits the merge to the keys a cycle loaded (see ``gold_upsert_event_time``).
    """
    merged = gold_upsert_event_time(bronze, gold, now, touched)
    new_gold, counts = write_with_actions(merged, f"{out}/gold", GOLD, "gold")
    flagged = bronze_mark_processed(bronze, now)
    write_table(flagged, f"{out}/bronze_promoted")
    new_bronze = read_table(_spark(bronze), f"{out}/bronze_promoted", BRONZE)
    return CycleResult(gold=new_gold, bronze=new_bronze, counts={"gold_written": counts["inserted"] + counts["updated"], **counts})


def log_cycle(pages: DataFrame, checked: DataFrame, gold_rows: int, out: str, replace: bool = False) -> None:
    """Log all given pages as one run, named after its latest fetch cycle; ``replace`` a log that holds this run alone."""
    facts = cycle_facts(pages, checked)
    run = facts.agg(
        F.max("batch_id").alias("batch_id"),
        F.sum("ok_pages").alias("ok_pages"),
        F.sum("server_errors").alias("server_errors"),
        F.min("started").alias("started"),
        F.max("finished").alias("finished"),
        F.sum("valid_records").alias("valid_records"),
        F.sum("rejected_records").alias("rejected_records"),
    )
    run = run.withColumn("gold_rows", F.lit(gold_rows).cast("bigint")).where(F.col("batch_id").isNotNull())
    if replace:
        write_table(run_log_rows(run).select(*RUN_LOG_COLUMNS, "batch_id"), f"{out}/run_log")
    else:
        append_log(f"{out}/run_log", run)


def load_and_promote(checked: DataFrame, bronze: DataFrame, gold: DataFrame, now, out: str,
                     incremental: bool = False, buckets: int | None = None, publish_changes: bool = False) -> CycleResult:
    """Quarantine rejects, upsert the valid records into bronze, merge gold by event time, flag bronze.

    The upserted bronze is not written on its own: the gold merge reads it from its lineage (its
    change set is already checkpointed), gold is written, and then bronze is written once, flagged.
    With ``incremental`` (bronze and gold left by an earlier cycle of the same pipeline) the gold
    merge compares only the keys this cycle loaded. With ``publish_changes`` what changes in gold is
    written first, as a table for copies of gold to follow, and gold is merged from that table.
    With ``buckets`` the caller publishes both tables at once, so they are written side by side.
    """
    with ThreadPoolExecutor(max_workers=2) as pool:
        rejects = pool.submit(quarantine, checked, f"{out}/quarantine")
        return _load_and_promote(checked, bronze, gold, now, out, incremental, buckets, publish_changes, rejects, pool)


def _load_and_promote(checked, bronze, gold, now, out, incremental, buckets, publish_changes, rejects: Future,
                      pool: ThreadPoolExecutor) -> CycleResult:
    valid = typed_valid(checked)
    upserted = bronze_upsert(bronze, valid, now)
    touched = valid.select(KEY) if incremental else None
    changes = None
    if publish_changes:
        write_table(gold_changes(upserted.drop("_action"), gold, now, touched), f"{out}/gold_changes")
        changes = _spark(gold).read.parquet(f"{out}/gold_changes")
        merged = apply_changes(gold, changes)
    else:
        merged = gold_upsert_event_time(upserted.drop("_action"), gold, now, touched)
    gold_written = pool.submit(write_with_actions, merged, f"{out}/gold", GOLD, "gold", buckets)
    if not buckets:
        gold_written.result()
    flagged = bronze_mark_processed(upserted, now)
    new_bronze, bcounts = write_with_actions(flagged, f"{out}/bronze_promoted", BRONZE, "bronze", buckets)
    new_gold, gcounts = gold_written.result()
    counts = {"rejected": rejects.result(), "bronze_inserted": bcounts["inserted"], "bronze_updated": bcounts["updated"],
              "gold_inserted": gcounts["inserted"], "gold_updated": gcounts["updated"],
              "gold_written": gcounts["inserted"] + gcounts["updated"]}
    return CycleResult(gold=new_gold, bronze=new_bronze, counts=counts,
                       extras={"changes": changes, "gold_buckets": gcounts.get("buckets"), "bronze_buckets": bcounts.get("buckets")})


def load_changes(checked: DataFrame, bronze: DataFrame, gold: DataFrame, now, out: str, version: int) -> dict:
    """``load_and_promote`` for a cycle with few records on tables that an earlier cycle left: writes only the rows that change.

    Bronze and gold are read once, for the jobs in the batch. Their new rows go to ``out``/bronze and ``out``/gold with a
    ``_version`` that tells later rows of a job from earlier ones. Returns the counts.
    """
    valid = typed_valid(checked)
    keys = F.broadcast(valid.select(KEY).distinct())

    def write(merged: DataFrame, name: str, schema) -> dict:
        rows = merged.where(F.col("_action").isNotNull()).withColumn("_version", F.lit(version)).coalesce(1)
        return write_with_actions(rows, f"{out}/{name}", schema, name)[1]

    with ThreadPoolExecutor(max_workers=3) as pool:
        rejects = pool.submit(quarantine, checked, f"{out}/quarantine")
        held = pool.map(lambda table: materialize(table.join(keys, KEY, "left_semi").hint("rebalance")), (bronze, gold))
        old_bronze, old_gold = held
        upserted = bronze_upsert(old_bronze, valid, now)
        bronze_written = pool.submit(write, bronze_mark_processed(upserted, now), "bronze", BRONZE)
        gcounts = write(gold_upsert_event_time(upserted.drop("_action"), old_gold, now), "gold", GOLD)
        return {"rejected": rejects.result(), "bronze_written": bronze_written.result()["rows"], "gold_written": gcounts["rows"]}


def canonical_cycle(pages: DataFrame, bronze: DataFrame, gold: DataFrame, now, out: str, publish_changes: bool = False) -> CycleResult:
    """Default mode: extraction, last-arrival bronze upsert, event-time gold merge, flag, log, serve."""
    checked = checked_batch(pages)
    result = load_and_promote(checked, bronze, gold, now, out, publish_changes=publish_changes)
    log_cycle(pages, checked, result.counts["gold_written"], out)
    result.extras["serving"] = refresh_serving_tables(result.gold, f"{out}/serving")
    return result


def workflow_cycle(pages: DataFrame, bronze: DataFrame, gold: DataFrame, now, out: str) -> CycleResult:
    """Workflow mode: alias-aware parsing, last-arrival bronze upsert, bronze preview, load-time gold merge, log."""
    checked = checked_batch(pages, aliases=True)
    rejects = quarantine(checked, f"{out}/quarantine")
    new_bronze, bcounts = write_with_actions(bronze_upsert(bronze, typed_valid(checked), now), f"{out}/bronze", BRONZE, "bronze")
    write_table(recent_bronze_preview(new_bronze), f"{out}/preview")
    preview = _spark(bronze).read.parquet(f"{out}/preview")
    new_gold, gcounts = write_with_actions(gold_upsert_load_time(new_bronze, gold, now), f"{out}/gold", GOLD, "gold")
    written = gcounts["inserted"] + gcounts["updated"]
    log_cycle(pages, checked, written, out)
    return CycleResult(gold=new_gold, bronze=new_bronze, counts={"rejected": rejects, "gold_written": written, **bcounts},
                       extras={"preview": preview})


def script_cycle(pages: DataFrame, bronze: DataFrame, gold: DataFrame, now, out: str) -> CycleResult:
    """Polling-script mode: its own first-page fetches only, first-write-wins insert, placeholders."""
    checked = checked_batch(pages, script_only=True)
    rejects = quarantine(checked, f"{out}/quarantine")
    new_bronze, bcounts = write_with_actions(bronze_insert_new(bronze, typed_valid(checked), now), f"{out}/bronze", BRONZE, "bronze")
    new_gold, gcounts = write_with_actions(gold_force_complete(new_bronze, gold, now), f"{out}/gold", GOLD, "gold")
    return CycleResult(gold=new_gold, bronze=new_bronze, counts={"rejected": rejects, "bronze_inserted": bcounts["inserted"], **gcounts})


def repair_and_backfill_gold(bronze: DataFrame, gold: DataFrame, now, out: str) -> CycleResult:
    """The manual fix-up: repair incomplete rows, backfill missing ones, then write and log an audit and a sample."""
    repaired, rcounts = write_with_actions(gold_repair(bronze, gold, now), f"{out}/gold_repaired", GOLD, "repair")
    filled, fcounts = write_with_actions(gold_backfill(bronze, repaired, now), f"{out}/gold", GOLD, "backfill")
    reports = {"completeness": gold_completeness(filled), "sample": latest_gold_sample(filled, 10)}
    for name, report in reports.items():
        write_table(report, f"{out}/{name}")
        reports[name] = _spark(bronze).read.parquet(f"{out}/{name}")
        for row in reports[name].collect():  # one row of counts; ten sampled rows
            LOG.info("%s: %s", name, row.asDict())
    return CycleResult(gold=filled, bronze=bronze, extras=reports,
                       counts={"repaired": rcounts["updated"], "backfilled": fcounts["inserted"]})


def rebuild_from_landing(pages: DataFrame, out: str) -> CycleResult:
    """Rebuild bronze and gold from empty by replaying every landed cycle in batch order."""
    checked = materialize(parse_feed(pages))
    rejects = quarantine(checked, f"{out}/quarantine")
    replay = replay_cycles(pages, checked)
    spark = _spark(pages)
    write_table(replay["bronze"], f"{out}/bronze")
    write_table(replay["gold"], f"{out}/gold")
    facts = cycle_facts(pages, checked, replay["writes"])
    append_log(f"{out}/run_log", facts)
    return CycleResult(
        gold=read_table(spark, f"{out}/gold", GOLD), bronze=read_table(spark, f"{out}/bronze", BRONZE),
        counts={"rejected": rejects},
    )


def persist_layer_tables(tables: dict[str, DataFrame], out: str) -> dict[str, DataFrame]:
    """Write each layer table to its own folder and read it back under its fixed schema."""
    from ..schemas import LAYER_SCHEMAS

    back = {}
    for name, df in tables.items():
        schema = LAYER_SCHEMAS[name]
        write_table(df.select(*schema.fieldNames()), f"{out}/{name}")
        back[name] = read_table(df.sparkSession, f"{out}/{name}", schema)
    return back


__all__ = [
    "CycleResult",
    "canonical_cycle",
    "load_and_promote",
    "workflow_cycle",
    "script_cycle",
    "ingest_feed_to_bronze",
    "load_feed_to_bronze",
    "promote_bronze_to_gold",
    "repair_and_backfill_gold",
    "rebuild_from_landing",
    "refresh_serving_tables",
    "persist_layer_tables",
]
