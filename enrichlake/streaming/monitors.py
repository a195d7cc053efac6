"""Streaming monitors of the feed: job counts per latest status, and hourly feed volumes.

Each micro-batch writes a summary of its own pages: every job's latest record, the hourly sums, the distinct
(hour, job) pairs. Summaries are such that two of them combine into the summary of both, so results are read by
combining all of them, in any order and however late a page came.

A summary replaces the folder ``epoch=N``, so a replayed micro-batch adds nothing twice. Every ``COMPACT_EVERY``
micro-batches one takes in those before it, and a reader needs only the files from there on.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.records import parse_feed, typed_valid
from ..schemas import KEY
from ..sources.feed import stream_cycles
from ..sources.tables import read_table, write_table

COMPACT_EVERY = 100
# Most fetch cycles in one micro-batch: a day of them. Summaries don't depend on how cycles are grouped.
CYCLES = 288

Combine = Callable[[DataFrame], DataFrame]

LATEST = f"{KEY} string, latest struct<fetched_at: timestamp_ntz, fetch_id: bigint, pos: int, status_processamento: string>"
VOLUMES = ["pages_ok", "records", "valid_records", "rejected_records"]
HOURLY = "window_start timestamp_ntz, " + ", ".join(f"{c} bigint" for c in VOLUMES)
PAIRS = f"window_start timestamp_ntz, {KEY} string"


def latest_records(rows: DataFrame) -> DataFrame:
    """The last record of each job in arrival order."""
    return rows.groupBy(KEY).agg(F.max("latest").alias("latest"))


def hourly_sums(rows: DataFrame) -> DataFrame:
    return rows.groupBy("window_start").agg(*[F.sum(c).cast("bigint").alias(c) for c in VOLUMES])


def _summaries(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """The summaries at ``path`` since the last one that took in all before it, up to epoch ``before``."""
    kept = read_table(spark, path, spark.createDataFrame([], f"{schema}, epoch int").schema)
    if before is not None:
        kept = kept.where(F.col("epoch") < before)
    last = kept.agg(F.max("epoch")).first()[0] or 0
    return kept.where(F.col("epoch") >= last - last % COMPACT_EVERY).drop("epoch")


def write_summary(rows: DataFrame, epoch: int, path: str, schema: str, combine: Combine) -> None:
    """Store what ``combine`` makes of ``rows``, and now and then of all earlier summaries as well."""
    if epoch and epoch % COMPACT_EVERY == 0:
        rows = rows.unionByName(_summaries(rows.sparkSession, path, schema, epoch))
    write_table(combine(rows), f"{path}/epoch={epoch}")


def _valid() -> Column:
    return F.size("reasons") == 0


def start_status_counts(spark: SparkSession, landing: str, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep every job's latest delivered record."""
    def apply(pages: DataFrame, epoch: int) -> None:
        valid = typed_valid(parse_feed(pages))
        latest = F.struct("fetched_at", "fetch_id", "pos", "status_processamento").alias("latest")
        write_summary(valid.select(KEY, latest), epoch, f"{out}/latest", LATEST, latest_records)

    return stream_cycles(spark, landing, checkpoint, apply, trigger, CYCLES)


def status_counts(spark: SparkSession, out: str) -> DataFrame:
    """Current job count per status, each job counted once at its latest record."""
    latest = latest_records(_summaries(spark, f"{out}/latest", LATEST))
    return latest.groupBy(F.col("latest.status_processamento").alias("status_processamento")).agg(F.count(F.lit(1)).alias("jobs"))


def _hour() -> Column:
    return F.date_trunc("hour", F.col("fetched_at")).cast("timestamp_ntz").alias("window_start")


def start_feed_windows(spark: SparkSession, landing: str, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep hourly feed volumes and the jobs seen in each hour."""
    def apply(pages: DataFrame, epoch: int) -> None:
        none, ok = F.lit(0).cast("bigint"), F.col("http_status") == 200
        size = F.when(ok, F.coalesce(F.size("data"), F.lit(0))).otherwise(0)
        of_pages = pages.select(_hour(), F.when(ok, 1).otherwise(0).alias("pages_ok"), size.alias("records"),
                                none.alias("valid_records"), none.alias("rejected_records"))
        checked = parse_feed(pages)
        typed = typed_valid(checked).select(_hour(), KEY)
        of_records = checked.select(_hour(), none.alias("pages_ok"), none.alias("records"),
                                    F.when(_valid(), 1).otherwise(0).alias("valid_records"),
                                    F.when(_valid(), 0).otherwise(1).alias("rejected_records"))
        write_summary(of_pages.unionByName(of_records), epoch, f"{out}/volumes", HOURLY, hourly_sums)
        write_summary(typed, epoch, f"{out}/jobs", PAIRS, DataFrame.distinct)

    return stream_cycles(spark, landing, checkpoint, apply, trigger, CYCLES)


def feed_windows(spark: SparkSession, out: str) -> DataFrame:
    """Hourly volumes with the exact number of distinct jobs."""
    sums = hourly_sums(_summaries(spark, f"{out}/volumes", HOURLY))
    jobs = _summaries(spark, f"{out}/jobs", PAIRS).distinct().groupBy("window_start").agg(F.count(F.lit(1)).alias("distinct_keys"))
    return sums.join(jobs, "window_start", "left").select(
        "window_start",
        F.timestamp_add("HOUR", F.lit(1), F.col("window_start")).alias("window_end"),
        *VOLUMES,
        F.coalesce("distinct_keys", F.lit(0).cast("bigint")).alias("distinct_keys"),
    )
