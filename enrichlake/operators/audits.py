"""Integrity and history audits across bronze, gold and the feed.

Bronze and gold meet in one keyed join each; per-workspace results are partial aggregates, so a
workspace holding a large share of jobs is combined map-side before its single shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exact import mean_minutes_of_micros, micros_between, minutes_between
from ..schemas import GOLD_COLUMNS, KEY
from .gold import gold_projection
from .ordered import time_bucket, with_position

DAY = 86_400


def key_violations(bronze: DataFrame, gold: DataFrame) -> DataFrame:
    """Duplicate keys in either table and gold keys with no bronze parent."""

    def duplicates(df: DataFrame, kind: str) -> DataFrame:
        counts = df.groupBy(KEY).agg(F.count(F.lit(1)).alias("n"))
        return counts.where(F.col("n") > 1).select(F.lit(kind).alias("kind"), KEY, "n")

    orphans = (
        gold.join(bronze.select(KEY), KEY, "left_anti")
        .groupBy(KEY)
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit("orphan_gold").alias("kind"), KEY, "n")
    )
    return duplicates(bronze, "duplicate_bronze").unionByName(duplicates(gold, "duplicate_gold")).unionByName(orphans)


def bronze_gold_reconciliation(bronze: DataFrame, gold: DataFrame) -> DataFrame:
    """Per workspace: bronze rows, rows in gold, missing, stale and orphaned gold rows."""
    b = bronze.select(KEY, F.col("id_workspace").alias("b_ws"), F.col("data_atualizacao").alias("b_upd"), F.lit(True).alias("_b"))
    g = gold.select(KEY, F.col("id_workspace").alias("g_ws"), F.col("data_atualizacao").alias("g_upd"), F.lit(True).alias("_g"))
    j = b.join(g, KEY, "full")
    in_b, in_g = F.col("_b").isNotNull(), F.col("_g").isNotNull()
    stale = in_b & in_g & F.coalesce(F.col("b_upd") > F.col("g_upd"), F.lit(False))
    per = j.select(
        F.when(in_b, F.col("b_ws")).otherwise(F.col("g_ws")).alias("id_workspace"),
        in_b.alias("_in_b"),
        (in_b & in_g).alias("_both"),
        stale.alias("_stale"),
        (in_g & ~in_b).alias("_orphan"),
    )
    agg = per.groupBy("id_workspace").agg(
        F.count_if("_in_b").alias("bronze_rows"),
        F.count_if("_both").alias("in_gold"),
        F.count_if("_stale").alias("stale"),
        F.count_if("_orphan").alias("orphans"),
    )
    return agg.select(
        "id_workspace", "bronze_rows", "in_gold", (F.col("bronze_rows") - F.col("in_gold")).alias("missing_in_gold"),
        "stale", "orphans",
    )


def gold_freshness_lag(bronze: DataFrame, gold: DataFrame) -> DataFrame:
    """Per bronze workspace: gold rows behind bronze's latest load, with max and mean lag."""
    b = bronze.select(KEY, "id_workspace", "dw_updated_at")
    g = gold.select(KEY, "data_atualizacao_dw")
    behind = b.join(g, KEY).where(F.col("dw_updated_at") > F.col("data_atualizacao_dw"))
    lag = micros_between(F.col("data_atualizacao_dw"), F.col("dw_updated_at"))
    agg = behind.groupBy("id_workspace").agg(
        F.count(F.lit(1)).alias("rows_behind"),
        F.max(lag).alias("_max"),
        F.sum(lag.cast("decimal(38,0)")).alias("_sum"),
    )
    return agg.select(
        "id_workspace",
        "rows_behind",
        mean_minutes_of_micros(F.col("_max"), F.lit(1), 2, 14).alias("max_lag_minutes"),
        mean_minutes_of_micros(F.col("_sum"), F.col("rows_behind"), 2, 14).alias("mean_lag_minutes"),
    )


AUDITED_COLUMNS = [c for c in GOLD_COLUMNS if c not in (KEY, "data_atualizacao_dw")]


def gold_drift_audit(bronze: DataFrame, gold: DataFrame) -> DataFrame:
    """Gold rows that differ from a fresh projection of their bronze row, with the columns that do."""
    b = bronze.select(*[F.col(c).alias("b_" + c) if c != KEY else F.col(c) for c in bronze.columns])
    j = gold.join(b, KEY)
    fresh = gold_projection("b_", "canonical")
    nullable_bucket = gold_projection("b_", "null_preserving")["categoria_tamanho_job"]
    diffs = []
    for c in AUDITED_COLUMNS:
        same = F.col(c).eqNullSafe(fresh[c])
        if c == "categoria_tamanho_job":
            same = same | F.col(c).eqNullSafe(nullable_bucket)
        diffs.append(F.when(~same, F.lit(c)))
    out = j.select(KEY, F.array_compact(F.array(*diffs)).alias("differing"))
    return out.withColumn("n_differing", F.size("differing")).where(F.col("n_differing") > 0)


def workspace_renames(bronze: DataFrame, gold: DataFrame, valid: DataFrame) -> DataFrame:
    """Workspace ids seen under two or more names across bronze, gold and the feed."""
    cols = ["id_workspace", "nome_workspace", KEY]
    seen = (
        bronze.select(*cols)
        .unionByName(gold.select(*cols))
        .unionByName(valid.select(*cols))
        .withColumn(KEY, F.lower(KEY))
    )
    names = (
        seen.where(F.col("nome_workspace").isNotNull())
        .select("id_workspace", "nome_workspace")
        .distinct()
        .groupBy("id_workspace")
        .agg(F.sort_array(F.collect_list("nome_workspace")).alias("names"))
        .withColumn("n_names", F.size("names").cast("bigint"))
        .where(F.col("n_names") >= 2)
    )
    jobs = seen.select("id_workspace", KEY).distinct().groupBy("id_workspace").agg(F.count(F.lit(1)).alias("jobs"))
    return names.join(jobs, "id_workspace").select("id_workspace", "names", "n_names", "jobs")


def job_status_history(bronze: DataFrame, valid: DataFrame) -> DataFrame:
    """Each job's distinct (status, update time) states in time order, with validity intervals.

    ``valid`` holds the typed feed records with fetched_at, fetch_id and pos. A state first seen in
    bronze comes before any feed delivery of it.
    """
    first_seen_bronze = F.struct(F.lit(0).alias("src"), F.lit(None).cast("timestamp_ntz").alias("t"),
                                 F.lit(None).cast("bigint").alias("f"), F.lit(None).cast("int").alias("p"))
    states = bronze.select(KEY, "status_processamento", "data_atualizacao", first_seen_bronze.alias("seen")).unionByName(
        valid.select(
            KEY, "status_processamento", "data_atualizacao",
            F.struct(F.lit(1).alias("src"), F.col("fetched_at").alias("t"), F.col("fetch_id").alias("f"), F.col("pos").alias("p")).alias("seen"),
        )
    )
    distinct = states.groupBy(KEY, "status_processamento", "data_atualizacao").agg(F.min("seen").alias("seen"))
    order = Window.partitionBy(KEY).orderBy(F.col("data_atualizacao").asc_nulls_last(), F.col("seen"))
    versions = distinct.withColumns(
        {
            "version": F.row_number().over(order).cast("int"),
            "valid_to": F.lead("data_atualizacao").over(order),
            "_n": F.count(F.lit(1)).over(Window.partitionBy(KEY)),
        }
    )
    return versions.select(
        KEY,
        "version",
        "status_processamento",
        F.col("data_atualizacao").alias("valid_from"),
        "valid_to",
        (F.col("version") == F.col("_n")).alias("is_current"),
    )


def status_transitions(history: DataFrame) -> DataFrame:
    """Counts of moves between consecutive statuses of each job, and of jobs making them."""
    order = Window.partitionBy(KEY).orderBy("version")
    pairs = history.select(
        KEY,
        F.col("status_processamento").alias("from_status"),
        F.lead("status_processamento").over(order).alias("to_status"),
        F.lead("version").over(order).alias("_next"),
    ).where(F.col("_next").isNotNull())
    per_job = pairs.groupBy("from_status", "to_status", KEY).agg(F.count(F.lit(1)).alias("_t"))
    return per_job.groupBy("from_status", "to_status").agg(
        F.sum("_t").cast("bigint").alias("transitions"), F.count(F.lit(1)).alias("jobs")
    )


def stuck_jobs(gold: DataFrame, now, hours: float = 6) -> DataFrame:
    """Gold jobs still EM_PROCESSAMENTO that were created at least ``hours`` before ``now``."""
    ts = F.lit(now).cast("timestamp_ntz")
    cutoff = F.timestamp_add("MICROSECOND", F.lit(int(-hours * 3_600_000_000)), ts)
    rows = gold.where((F.col("status_processamento") == "EM_PROCESSAMENTO") & (F.col("data_criacao") <= cutoff))
    return rows.select(
        KEY, "id_workspace", "data_criacao", "data_atualizacao",
        minutes_between(F.col("data_criacao"), ts, 2, 14).alias("age_minutes"),
    )


def retry_queue(gold: DataFrame, bucket_seconds: int = DAY) -> DataFrame:
    """Jobs needing reprocessing, numbered per workspace oldest update first (NULL last), then key."""
    rows = gold.where(F.col("necessita_reprocessamento")).select(
        KEY, "id_workspace", "status_processamento", "total_contatos", "data_atualizacao"
    )
    order = [F.col("data_atualizacao").asc_nulls_last(), F.col(KEY).asc()]
    ranked = with_position(rows, ["id_workspace"], order, time_bucket(F.col("data_atualizacao"), bucket_seconds), "queue_position")
    return ranked.select(KEY, "id_workspace", "status_processamento", "total_contatos", "data_atualizacao", "queue_position")


# --- Expected-result SQL (DuckDB), used by the tests ---------------------------------------------------

KEY_VIOLATIONS_SQL = """
SELECT 'duplicate_bronze' AS kind, id_enriquecimento, count(*) AS n FROM bronze_jobs GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'duplicate_gold', id_enriquecimento, count(*) FROM gold_jobs GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'orphan_gold', id_enriquecimento, count(*) FROM gold_jobs
WHERE id_enriquecimento NOT IN (SELECT id_enriquecimento FROM bronze_jobs) GROUP BY 2
"""

BRONZE_GOLD_RECONCILIATION_SQL = """
WITH j AS (
  SELECT coalesce(b.id_workspace, g.id_workspace) AS id_workspace,
         b.id_enriquecimento IS NOT NULL AS in_b, g.id_enriquecimento IS NOT NULL AS in_g,
         coalesce(b.data_atualizacao > g.data_atualizacao, false) AS newer
  FROM bronze_jobs b FULL OUTER JOIN gold_jobs g USING (id_enriquecimento)
)
SELECT id_workspace, count(*) FILTER (WHERE in_b) AS bronze_rows, count(*) FILTER (WHERE in_b AND in_g) AS in_gold,
       count(*) FILTER (WHERE in_b) - count(*) FILTER (WHERE in_b AND in_g) AS missing_in_gold,
       count(*) FILTER (WHERE in_b AND in_g AND newer) AS stale, count(*) FILTER (WHERE in_g AND NOT in_b) AS orphans
FROM j GROUP BY id_workspace
"""

GOLD_FRESHNESS_LAG_SQL = """
WITH behind AS (
  SELECT b.id_workspace, date_diff('microsecond', g.data_atualizacao_dw, b.dw_updated_at) AS us
  FROM bronze_jobs b JOIN gold_jobs g USING (id_enriquecimento) WHERE b.dw_updated_at > g.data_atualizacao_dw
)
SELECT id_workspace, count(*) AS rows_behind,
       CAST(CAST((2 * max(us) + 600000) // 1200000 AS DECIMAL(18,0)) * 0.01 AS DECIMAL(14,2)) AS max_lag_minutes,
       CAST(CAST((2 * sum(CAST(us AS HUGEINT)) + 600000 * count(*)) // (1200000 * count(*)) AS DECIMAL(18,0)) * 0.01
            AS DECIMAL(14,2)) AS mean_lag_minutes
FROM behind GROUP BY id_workspace
"""
