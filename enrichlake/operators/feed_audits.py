"""Monitoring of the source feed: fetch health, repeats, field drift, latest state, sessions, lag.

Inputs are the landed pages, the unnested records (``unnest_feed_pages``) and the checked records
(``records.parse_feed``), which keep fetch_id, batch_id, fetched_at and pos for arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import parse_object
from ..functions.exact import exact_percentage, micros_between, MICROS_PER_MINUTE
from ..schemas import JOB_FIELDS, KEY
from ..sources.feed import arrival_seq
from .analytics import QUANTILE_ACCURACY
from .ordered import with_session_start
from .records import FIELD_ALIASES

HOUR = 3_600


def feed_fetch_health(pages: DataFrame) -> DataFrame:
    """Per fetch cycle: pages ok, throttled, failed, server error, records, empty pages, span, fetchers."""
    status = F.col("http_status")
    ok = status == 200
    size = F.when(F.col("data").isNull(), F.lit(0)).otherwise(F.size("data"))
    return pages.groupBy("batch_id").agg(
        F.count_if(ok).alias("pages_ok"),
        F.count_if(status == 429).alias("throttled"),
        F.count_if(status.isin(400, 500)).alias("failed"),
        F.coalesce(F.max(status == 500), F.lit(False)).alias("server_error"),
        F.sum(F.when(ok, size).otherwise(0)).cast("bigint").alias("records"),
        F.count_if(ok & (size == 0)).alias("empty_pages"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
        F.sort_array(F.collect_set("fetcher")).alias("fetchers"),
    )


def duplicate_feed_records(checked_valid: DataFrame, bronze: DataFrame) -> DataFrame:
    """Keys delivered more than once, with how many distinct texts and states they came in.

    ``checked_valid`` holds typed valid records with fetched_at and payload_original (the text).
    """
    state = F.struct("status_processamento", "data_atualizacao")
    per_key = checked_valid.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct(F.xxhash64("payload_original")).alias("distinct_texts"),  # a hash, so that no text is shuffled
        F.count_distinct(state).alias("distinct_states"),
        F.min("fetched_at").alias("first_arrival"),
        F.max("fetched_at").alias("last_arrival"),
    ).where(F.col("deliveries") >= 2)
    known = bronze.select(KEY).distinct().withColumn("in_bronze", F.lit(True))
    joined = per_key.join(known, KEY, "left")
    return joined.select(
        KEY, "deliveries", "distinct_texts", "distinct_states", "first_arrival", "last_arrival",
        F.coalesce("in_bronze", F.lit(False)).alias("in_bronze"),
    )


def payload_field_drift(records: DataFrame) -> DataFrame:
    """Top-level field names of the object records, how often each occurs, and their kind."""
    keys = F.when(parse_object(F.col("record"), f"{JOB_FIELDS[0]} string").isNotNull(), F.json_object_keys("record"))
    objects = records.select(keys.alias("keys")).where(F.col("keys").isNotNull())
    total = objects.agg(F.count(F.lit(1)).alias("_objects"))
    fields = objects.select(F.explode(F.array_distinct("keys")).alias("field")).groupBy("field").agg(
        F.count(F.lit(1)).alias("records")
    )
    kind = (
        F.when(F.col("field").isin(*JOB_FIELDS), "primary")
        .when(F.col("field").isin(*FIELD_ALIASES.values()), "alias")
        .otherwise("extra")
    )
    return fields.crossJoin(F.broadcast(total)).select(
        "field", "records", exact_percentage(F.col("records"), F.col("_objects"), 2, 5).alias("share"), kind.alias("kind")
    )


def latest_feed_state(checked_valid: DataFrame) -> DataFrame:
    """Per key, the last valid record in arrival order, its delivery count and first fetch time."""
    fields = [c for c in JOB_FIELDS if c != KEY]
    agg = checked_valid.groupBy(KEY).agg(
        F.max_by(F.struct(*fields), arrival_seq()).alias("last"),
        F.count(F.lit(1)).alias("deliveries"),
        F.min("fetched_at").alias("first_fetched_at"),
    )
    return agg.select(KEY, *[F.col(f"last.{c}").alias(c) for c in fields], "deliveries", "first_fetched_at")


def workspace_activity_sessions(checked_valid: DataFrame, gap_minutes: int = 30, bucket_seconds: int = HOUR) -> DataFrame:
    """Per workspace, runs of source update times with no gap over ``gap_minutes``."""
    rows = checked_valid.where(F.col("data_atualizacao").isNotNull()).select("id_workspace", KEY, "data_atualizacao")
    sessions = with_session_start(rows, ["id_workspace"], "data_atualizacao", gap_minutes * 60, bucket_seconds)
    return sessions.groupBy("id_workspace", "session_start").agg(
        F.max("data_atualizacao").alias("session_end"),
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(KEY).alias("jobs"),
    )


def reject_reason_summary(checked: DataFrame) -> DataFrame:
    """Per fetch cycle and reason, rejected records and their share of the cycle's records."""
    per_batch = checked.groupBy("batch_id").agg(F.count(F.lit(1)).alias("_all"))
    reasons = checked.where(F.size("reasons") > 0).select("batch_id", F.explode("reasons").alias("reason"))
    counts = reasons.groupBy("batch_id", "reason").agg(F.count(F.lit(1)).alias("rejected"))
    return counts.join(per_batch, "batch_id").select(
        "batch_id", "reason", "rejected", exact_percentage(F.col("rejected"), F.col("_all"), 2, 5).alias("share")
    )


def ingest_lag_quantiles(checked_valid: DataFrame) -> DataFrame:
    """Per landing day: record count and approximate quantiles of update-to-landing lag in minutes."""
    rows = checked_valid.where(F.col("data_atualizacao").isNotNull())
    lag = micros_between(F.col("data_atualizacao"), F.col("fetched_at")).cast("double") / F.lit(float(MICROS_PER_MINUTE))
    agg = rows.groupBy(F.to_date("fetched_at").alias("dia")).agg(
        F.count(F.lit(1)).alias("records"), F.percentile_approx(lag, [0.5, 0.95, 0.99], QUANTILE_ACCURACY).alias("q")
    )
    return agg.select("dia", "records", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))


# --- Expected-result SQL (DuckDB), used by the tests ---------------------------------------------------

FEED_FETCH_HEALTH_SQL = """
SELECT batch_id, count(*) FILTER (WHERE http_status = 200) AS pages_ok,
       count(*) FILTER (WHERE http_status = 429) AS throttled,
       count(*) FILTER (WHERE http_status IN (400, 500)) AS failed,
       coalesce(bool_or(http_status = 500), false) AS server_error,
       CAST(coalesce(sum(CASE WHEN http_status = 200 THEN coalesce(len(data), 0) ELSE 0 END), 0) AS BIGINT) AS records,
       count(*) FILTER (WHERE http_status = 200 AND coalesce(len(data), 0) = 0) AS empty_pages,
       min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch,
       list_sort(list_distinct(list(fetcher))) AS fetchers
FROM feed_pages GROUP BY batch_id
"""

UNNEST_FEED_PAGES_SQL = """
SELECT fetch_id, batch_id, fetched_at, coalesce(meta.page, request_page) AS page,
       CAST(generate_subscripts(data, 1) - 1 AS INTEGER) AS pos, unnest(data) AS record
FROM feed_pages WHERE http_status = 200 AND data IS NOT NULL
"""
