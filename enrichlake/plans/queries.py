"""Every job and report, bound to a folder of source tables.

Each function takes a Spark session and a folder holding ``feed_pages``, ``bronze_jobs``,
``gold_jobs`` and ``run_log`` (``<folder>/<name>.parquet``), and returns a DataFrame. Jobs that
write tables write them to a fresh folder under the cluster's shared folder
(``spark.checkpoint.dir``) and return what they wrote, read back. Parameters a caller would pass
(``now``, a workspace, filters) have fixed defaults here: ``now`` is the end of the landed week.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.derive import (
    DURATION_SQL_EXPR,
    PER_CONTACT_SQL_EXPR,
    gold_projection_sql,
    size_sql,
)
from ..operators import (
    audits, concurrency, feed_audits, gold as gold_ops, history, records, workspaces,
)
from ..schemas import BRONZE, GOLD, RUN_LOG_COLUMNS
from ..sources import export
from ..sources.feed import land_pages, read_landed_pages, unnest_feed_pages as _unnest
from ..sources.tables import materialize, new_output_folder, read_layer, read_table, write_table
from . import cycles, recovery

NOW = dt.datetime(2026, 12, 8, 0, 0, 0)
CASCADE_WORKSPACE = "WS550024"


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_layer(spark, folder, name)


def _pages(spark, folder):
    return _t(spark, folder, "feed_pages")


def _bronze(spark, folder):
    return _t(spark, folder, "bronze_jobs")


def _gold(spark, folder):
    return _t(spark, folder, "gold_jobs")


def _logs(spark, folder):
    return _t(spark, folder, "run_log")


def _checked(spark, folder):
    return records.parse_feed(_pages(spark, folder))


def _valid(spark, folder):
    return records.typed_valid(_checked(spark, folder))


def _stored_valid(spark, folder):
    # Parsed once and checkpointed, for jobs that read the records in several branches of their plan.
    return records.typed_valid(materialize(_checked(spark, folder)))


def _drop_action(df: DataFrame) -> DataFrame:
    return df.drop("_action")


# --- Reports over gold --------------------------------------------------------------------------


def peak_running_jobs(spark, folder):
    """Per day: jobs started, the most jobs running at once and when that was first reached."""
    return concurrency.peak_running_jobs(_gold(spark, folder))


def stuck_jobs(spark, folder):
    """Gold jobs still in processing six hours or more after creation, as of NOW."""
    return audits.stuck_jobs(_gold(spark, folder), NOW, 6)


def retry_queue(spark, folder):
    """Jobs needing reprocessing, numbered per workspace oldest update first."""
    return audits.retry_queue(_gold(spark, folder))


# --- Derivations over bronze ------------------------------------------------------------------

def _per_bronze(spark, folder, **cols):
    return _bronze(spark, folder).select("id_enriquecimento", *[c.alias(n) for n, c in cols.items()])


def translate_contact_type(spark, folder):
    """Each bronze job's contact type and its gold label."""
    from ..functions.derive import translate_contact_type as t

    return _bronze(spark, folder).select("id_enriquecimento", "tipo_contato", t(F.col("tipo_contato")).alias("tipo_traduzido"))


def translate_status(spark, folder):
    """Each bronze job's status and its gold label."""
    from ..functions.derive import translate_status as t

    return _bronze(spark, folder).select(
        "id_enriquecimento", "status_processamento", t(F.col("status_processamento")).alias("status_traduzido")
    )


def duration_minutes(spark, folder):
    """Each bronze job's duration in minutes, exact to two places."""
    from ..functions.derive import duration_minutes as d

    return _per_bronze(spark, folder, duracao_processamento_minutos=d(F.col("data_criacao"), F.col("data_atualizacao")))


def minutes_per_contact(spark, folder):
    """Each bronze job's minutes per contact, exact to four places."""
    from ..functions.derive import minutes_per_contact as m

    return _per_bronze(
        spark, folder,
        tempo_por_contato_minutos=m(F.col("data_criacao"), F.col("data_atualizacao"), F.col("total_contatos")),
    )


def success_flag(spark, folder):
    """Whether each bronze job completed successfully."""
    from ..functions.derive import success_flag as s

    return _per_bronze(spark, folder, processamento_sucesso=s(F.col("status_processamento")))


def reprocess_flag(spark, folder):
    """Whether each bronze job failed or was canceled and needs a retry."""
    from ..functions.derive import reprocess_flag as r

    return _per_bronze(spark, folder, necessita_reprocessamento=r(F.col("status_processamento")))


def size_categories(spark, folder):
    """Each bronze job's size bucket under the three sizing rules."""
    from ..functions.derive import size_category

    n = F.col("total_contatos")
    return _bronze(spark, folder).select(
        "id_enriquecimento", "total_contatos",
        size_category(n, "canonical").alias("canonical"),
        size_category(n, "null_preserving").alias("null_preserving"),
        size_category(n, "half_open").alias("half_open"),
    )


def bronze_to_gold(spark, folder):
    """Every bronze row projected to the gold shape, loaded at NOW."""
    return gold_ops.bronze_to_gold(_bronze(spark, folder), NOW)


# --- Change detection and merges ------------------------------------------------------------------

def changed_by_event_time(spark, folder):
    """Bronze rows gold lacks or holds in an older source state."""
    return gold_ops.changed_by_event_time(_bronze(spark, folder), _gold(spark, folder))


def changed_by_load_time(spark, folder):
    """Bronze rows gold lacks or that were loaded after gold's copy."""
    return gold_ops.changed_by_load_time(_bronze(spark, folder), _gold(spark, folder))


def _write_gold(spark, merged: DataFrame, job: str) -> DataFrame:
    out = new_output_folder(spark, job)
    gold, _ = cycles.write_with_actions(merged, f"{out}/gold", GOLD, job)
    return gold


def _write_bronze(spark, merged: DataFrame, job: str) -> DataFrame:
    out = new_output_folder(spark, job)
    bronze, _ = cycles.write_with_actions(merged, f"{out}/bronze", BRONZE, job)
    return bronze


def gold_upsert_event_time(spark, folder):
    """Default promotion: gold after merging new or source-updated jobs; writes gold, then flagged bronze."""
    out = new_output_folder(spark, "gold_upsert_event_time")
    return cycles.promote_bronze_to_gold(_bronze(spark, folder), _gold(spark, folder), NOW, out).gold


def promote_bronze_to_gold(spark, folder):
    """The canonical promotion job: event-time gold merge, then the bronze promotion flag."""
    return gold_upsert_event_time(spark, folder)


def gold_upsert_load_time(spark, folder):
    """Workflow promotion: gold after merging jobs loaded after gold's copy; writes gold."""
    return _write_gold(spark, gold_ops.gold_upsert_load_time(_bronze(spark, folder), _gold(spark, folder), NOW), "gold_upsert_load_time")


def gold_force_complete(spark, folder):
    """Polling-script promotion: PROCESSING jobs become completed placeholders; writes gold."""
    return _write_gold(spark, gold_ops.gold_force_complete(_bronze(spark, folder), _gold(spark, folder), NOW), "gold_force_complete")


def gold_repair(spark, folder):
    """Gold with incomplete rows recomputed from bronze; writes gold."""
    return _write_gold(spark, gold_ops.gold_repair(_bronze(spark, folder), _gold(spark, folder), NOW), "gold_repair")


def gold_backfill(spark, folder):
    """Gold with every missing bronze job added; writes gold."""
    return _write_gold(spark, gold_ops.gold_backfill(_bronze(spark, folder), _gold(spark, folder), NOW), "gold_backfill")


def repair_and_backfill_gold(spark, folder):
    """The manual fix-up: repair, then backfill, then audit; writes gold."""
    out = new_output_folder(spark, "repair_and_backfill_gold")
    return cycles.repair_and_backfill_gold(_bronze(spark, folder), _gold(spark, folder), NOW, out).gold


def cascade_delete(spark, folder):
    """Gold after deleting one workspace's jobs from bronze and, by key, from gold; writes both."""
    out = new_output_folder(spark, "cascade_delete")
    bronze, gold = gold_ops.cascade_delete(_bronze(spark, folder), _gold(spark, folder), CASCADE_WORKSPACE)
    write_table(bronze, f"{out}/bronze")
    write_table(gold, f"{out}/gold")
    return read_table(spark, f"{out}/gold", GOLD)


def apply_workspace_renames(spark, folder):
    """Gold with each workspace's current name in all its rows; writes bronze and gold."""
    out = new_output_folder(spark, "apply_workspace_renames")
    bronze, gold = workspaces.apply_workspace_renames(_bronze(spark, folder), _gold(spark, folder))
    write_table(bronze, f"{out}/bronze")
    write_table(gold, f"{out}/gold")
    return read_table(spark, f"{out}/gold", GOLD)


def purge_workspace(spark, folder):
    """Landed pages without the elements of the largest workspace, and how many each lost; writes pages, bronze and gold."""
    out, bronze = new_output_folder(spark, "purge_workspace"), _bronze(spark, folder)
    pages, bronze, gold = workspaces.purge_workspace(
        _pages(spark, folder), bronze, _gold(spark, folder), workspaces.largest_workspace(bronze))
    land_pages(pages.drop("removed"), f"{out}/landing")
    write_table(bronze, f"{out}/bronze")
    write_table(gold, f"{out}/gold")
    return read_landed_pages(spark, f"{out}/landing").select("fetch_id", "data").join(pages.select("fetch_id", "removed"), "fetch_id")


# --- Audits -----------------------------------------------------------------------------------

def key_violations(spark, folder):
    """Duplicate job keys in either table and gold rows with no bronze parent."""
    return audits.key_violations(_bronze(spark, folder), _gold(spark, folder))


def bronze_gold_reconciliation(spark, folder):
    """Per workspace: jobs missing from gold, stale gold rows and orphans."""
    return audits.bronze_gold_reconciliation(_bronze(spark, folder), _gold(spark, folder))


def gold_freshness_lag(spark, folder):
    """Per workspace: how far gold's copies trail bronze's latest loads."""
    return audits.gold_freshness_lag(_bronze(spark, folder), _gold(spark, folder))


def gold_drift_audit(spark, folder):
    """Gold rows that differ from a fresh projection of their bronze row, and where."""
    return audits.gold_drift_audit(_bronze(spark, folder), _gold(spark, folder))


def workspace_renames(spark, folder):
    """Workspace ids seen under two or more names across bronze, gold and the feed."""
    return audits.workspace_renames(_bronze(spark, folder), _gold(spark, folder), _stored_valid(spark, folder))


def job_status_history(spark, folder):
    """Each job's timeline of distinct states with validity intervals."""
    return audits.job_status_history(_bronze(spark, folder), _valid(spark, folder))


def status_transitions(spark, folder):
    """How often jobs move from one status to the next."""
    return audits.status_transitions(job_status_history(spark, folder))


# --- Feed records and monitoring ----------------------------------------------------------------

def unnest_feed_pages(spark, folder):
    """One row per record of every landed 200 page, in arrival order."""
    return _unnest(_pages(spark, folder))


def extract_records(spark, folder):
    """The eight job fields of every feed record, read under their Portuguese names."""
    return records.extract_records(_pages(spark, folder))


def resolve_field_aliases(spark, folder):
    """The eight job fields with the workflow's English-alias fallback."""
    return records.resolve_field_aliases(_pages(spark, folder))


def validate_records(spark, folder):
    """The feed records the bronze constraints accept, typed."""
    return records.validate_records(_pages(spark, folder))


def quarantine_rejects(spark, folder):
    """The feed records that fail validation, with every reason; writes the quarantine."""
    out = new_output_folder(spark, "quarantine_rejects")
    cycles.quarantine(_checked(spark, folder), f"{out}/quarantine")
    from ..schemas import QUARANTINE

    return read_table(spark, f"{out}/quarantine", QUARANTINE)


def stamp_bronze_defaults(spark, folder):
    """Valid feed records with the control columns of a fresh bronze insert."""
    return records.stamp_bronze_defaults(_pages(spark, folder), NOW)


def feed_fetch_health(spark, folder):
    """Per fetch cycle: pages fetched, throttled and failed, records and empty pages."""
    return feed_audits.feed_fetch_health(_pages(spark, folder))


def duplicate_feed_records(spark, folder):
    """Jobs delivered more than once, split into exact repeats and changed states."""
    return feed_audits.duplicate_feed_records(_valid(spark, folder), _bronze(spark, folder))


def payload_field_drift(spark, folder):
    """Top-level field names of feed records, how often each occurs, and their kind."""
    return feed_audits.payload_field_drift(_unnest(_pages(spark, folder)))


def latest_feed_state(spark, folder):
    """Each job's last valid delivered record."""
    return feed_audits.latest_feed_state(_valid(spark, folder))


def workspace_activity_sessions(spark, folder):
    """Per workspace, runs of feed activity with no 30-minute gap."""
    return feed_audits.workspace_activity_sessions(_stored_valid(spark, folder))


def reject_reason_summary(spark, folder):
    """Per fetch cycle and reason, rejected records and their share."""
    return feed_audits.reject_reason_summary(materialize(_checked(spark, folder)))


def ingest_lag_quantiles(spark, folder):
    """Per landing day, approximate quantiles of update-to-landing lag."""
    return feed_audits.ingest_lag_quantiles(_valid(spark, folder))


# --- Run log ------------------------------------------------------------------------------------


def kpi_history_daily(spark, folder):
    """Per day with landed pages: the headline KPIs over all jobs as known at its end."""
    return history.kpi_history(_bronze(spark, folder), _valid(spark, folder), _pages(spark, folder))


# --- Cycles -------------------------------------------------------------------------------------

def ingest_feed_to_bronze(spark, folder):
    """The canonical landing job: parse, validate, quarantine and upsert into bronze."""
    out = new_output_folder(spark, "ingest_feed_to_bronze")
    return cycles.ingest_feed_to_bronze(_pages(spark, folder), _bronze(spark, folder), NOW, out).bronze


def canonical_cycle(spark, folder):
    """One default-mode cycle over all landed pages: bronze, gold, run log, serving tables."""
    out = new_output_folder(spark, "canonical_cycle")
    return cycles.canonical_cycle(_pages(spark, folder), _bronze(spark, folder), _gold(spark, folder), NOW, out).gold


def gold_change_feed(spark, folder):
    """What one canonical cycle over all landed pages changes in gold, as a table that copies of gold can apply."""
    out = new_output_folder(spark, "gold_change_feed")
    result = cycles.canonical_cycle(_pages(spark, folder), _bronze(spark, folder), _gold(spark, folder), NOW, out, publish_changes=True)
    return result.extras["changes"]


def recover_rejected_records(spark, folder):
    """What became of each quarantined feed record when read again with the English field aliases; writes bronze."""
    out = new_output_folder(spark, "recover_rejected_records")
    loaded = cycles.ingest_feed_to_bronze(_pages(spark, folder), _bronze(spark, folder), NOW, f"{out}/first")
    return recovery.recover_rejected_records(loaded.extras["checked"], loaded.bronze, NOW, out).outcomes


def workflow_cycle(spark, folder):
    """One cycle as the orchestrated workflow runs it."""
    out = new_output_folder(spark, "workflow_cycle")
    return cycles.workflow_cycle(_pages(spark, folder), _bronze(spark, folder), _gold(spark, folder), NOW, out).gold


def script_cycle(spark, folder):
    """One cycle as the polling script runs it."""
    out = new_output_folder(spark, "script_cycle")
    return cycles.script_cycle(_pages(spark, folder), _bronze(spark, folder), _gold(spark, folder), NOW, out).gold


def rebuild_from_landing(spark, folder):
    """Bronze and gold rebuilt from empty by replaying every landed cycle in order."""
    out = new_output_folder(spark, "rebuild_from_landing")
    return cycles.rebuild_from_landing(_pages(spark, folder), out).gold


def refresh_serving_tables(spark, folder):
    """The four dashboard tables recomputed from one gold snapshot; writes them."""
    out = new_output_folder(spark, "refresh_serving_tables")
    return cycles.refresh_serving_tables(_gold(spark, folder), out)


def persist_layer_tables(spark, folder):
    """Bronze, gold and the run log written and read back under their fixed schemas."""
    out = new_output_folder(spark, "persist_layer_tables")
    tables = {n: _t(spark, folder, n) for n in ("bronze_jobs", "gold_jobs", "run_log")}
    return cycles.persist_layer_tables(tables, out)["gold_jobs"]


# --- Expected-result SQL (DuckDB) for the bound jobs above, used by the tests ---------------------------
# Views are named after the source tables. ``now`` is NOW; the filters and paging are the ones the
# functions above pass.

NOW_SQL = "TIMESTAMP '2026-12-08 00:00:00'"

GOLD_COLS_SQL = (
    "id_enriquecimento, id_workspace, nome_workspace, total_contatos, tipo_contato, status_processamento, "
    "data_criacao, data_atualizacao, duracao_processamento_minutos, tempo_por_contato_minutos, "
    "processamento_sucesso, categoria_tamanho_job, necessita_reprocessamento, data_atualizacao_dw"
)

BRONZE_TO_GOLD_SQL = f"SELECT {gold_projection_sql(NOW_SQL)} FROM bronze_jobs"

CHANGED_BY_EVENT_TIME_SQL = """
SELECT b.* FROM bronze_jobs b LEFT JOIN gold_jobs g USING (id_enriquecimento)
WHERE g.id_enriquecimento IS NULL OR b.data_atualizacao > g.data_atualizacao
"""

CHANGED_BY_LOAD_TIME_SQL = """
SELECT b.* FROM bronze_jobs b LEFT JOIN gold_jobs g USING (id_enriquecimento)
WHERE g.id_enriquecimento IS NULL OR b.dw_updated_at > g.data_atualizacao_dw
"""

BRONZE_MARK_PROCESSED_SQL = f"""
SELECT id_enriquecimento, id_workspace, nome_workspace, total_contatos, tipo_contato, status_processamento,
       data_criacao, data_atualizacao, payload_original, true AS processado_gold, dw_ingested_at, {NOW_SQL} AS dw_updated_at
FROM bronze_jobs
"""

GOLD_UPSERT_EVENT_TIME_SQL = f"""
WITH changes AS ({CHANGED_BY_EVENT_TIME_SQL})
SELECT {GOLD_COLS_SQL} FROM gold_jobs WHERE id_enriquecimento NOT IN (SELECT id_enriquecimento FROM changes)
UNION ALL
SELECT {gold_projection_sql(NOW_SQL)} FROM changes
"""

GOLD_UPSERT_LOAD_TIME_SQL = f"""
WITH changes AS ({CHANGED_BY_LOAD_TIME_SQL}),
proj AS (SELECT {gold_projection_sql(NOW_SQL, 'null_preserving')} FROM changes)
SELECT {GOLD_COLS_SQL} FROM gold_jobs WHERE id_enriquecimento NOT IN (SELECT id_enriquecimento FROM changes)
UNION ALL
SELECT p.id_enriquecimento, coalesce(g.id_workspace, p.id_workspace),
       CASE WHEN g.id_enriquecimento IS NULL THEN p.nome_workspace ELSE g.nome_workspace END,
       p.total_contatos, p.tipo_contato, p.status_processamento, p.data_criacao, p.data_atualizacao,
       p.duracao_processamento_minutos, p.tempo_por_contato_minutos, p.processamento_sucesso,
       p.categoria_tamanho_job, p.necessita_reprocessamento, p.data_atualizacao_dw
FROM proj p LEFT JOIN gold_jobs g USING (id_enriquecimento)
"""

GOLD_FORCE_COMPLETE_SQL = f"""
WITH p AS (SELECT * FROM bronze_jobs WHERE status_processamento = 'PROCESSING')
SELECT g.id_enriquecimento, g.id_workspace, g.nome_workspace, g.total_contatos, g.tipo_contato,
       CASE WHEN p.id_enriquecimento IS NULL THEN g.status_processamento ELSE 'CONCLUIDO' END,
       g.data_criacao, g.data_atualizacao, g.duracao_processamento_minutos, g.tempo_por_contato_minutos,
       g.processamento_sucesso, g.categoria_tamanho_job, g.necessita_reprocessamento, g.data_atualizacao_dw
FROM gold_jobs g LEFT JOIN p USING (id_enriquecimento)
UNION ALL
SELECT id_enriquecimento, id_workspace, nome_workspace, total_contatos, tipo_contato, 'CONCLUIDO',
       data_criacao, data_atualizacao, CAST(0 AS DECIMAL(10,2)), CAST(0 AS DECIMAL(10,4)), true,
       {size_sql('half_open')}, false, {NOW_SQL}
FROM p WHERE id_enriquecimento NOT IN (SELECT id_enriquecimento FROM gold_jobs)
"""

_NEEDS_REPAIR_SQL = (
    "(g.duracao_processamento_minutos IS NULL OR g.tempo_por_contato_minutos IS NULL "
    "OR g.categoria_tamanho_job IS NULL OR g.tipo_contato IS NULL OR g.status_processamento = '')"
)

GOLD_REPAIR_SQL = f"""
WITH fresh AS (SELECT {gold_projection_sql(NOW_SQL, 'null_preserving')} FROM bronze_jobs)
SELECT g.id_enriquecimento, g.id_workspace, g.nome_workspace, g.total_contatos,
       CASE WHEN r THEN f.tipo_contato ELSE g.tipo_contato END,
       CASE WHEN r THEN f.status_processamento ELSE g.status_processamento END,
       g.data_criacao, g.data_atualizacao,
       CASE WHEN r THEN f.duracao_processamento_minutos ELSE g.duracao_processamento_minutos END,
       CASE WHEN r THEN f.tempo_por_contato_minutos ELSE g.tempo_por_contato_minutos END,
       CASE WHEN r THEN f.processamento_sucesso ELSE g.processamento_sucesso END,
       CASE WHEN r THEN f.categoria_tamanho_job ELSE g.categoria_tamanho_job END,
       CASE WHEN r THEN f.necessita_reprocessamento ELSE g.necessita_reprocessamento END,
       CASE WHEN r THEN f.data_atualizacao_dw ELSE g.data_atualizacao_dw END
FROM (SELECT g.*, {_NEEDS_REPAIR_SQL} AND EXISTS (SELECT 1 FROM bronze_jobs b WHERE b.id_enriquecimento = g.id_enriquecimento) AS r
      FROM gold_jobs g) g
LEFT JOIN fresh f USING (id_enriquecimento)
"""

GOLD_BACKFILL_SQL = f"""
SELECT {GOLD_COLS_SQL} FROM gold_jobs
UNION ALL
SELECT {gold_projection_sql(NOW_SQL, 'null_preserving')} FROM bronze_jobs
WHERE id_enriquecimento NOT IN (SELECT id_enriquecimento FROM gold_jobs)
"""

CASCADE_DELETE_SQL = f"""
SELECT {GOLD_COLS_SQL} FROM gold_jobs
WHERE id_enriquecimento NOT IN (SELECT id_enriquecimento FROM bronze_jobs WHERE id_workspace = '{CASCADE_WORKSPACE}')
"""

STUCK_JOBS_SQL = f"""
SELECT id_enriquecimento, id_workspace, data_criacao, data_atualizacao,
       CAST(CAST(sign(date_diff('microsecond', data_criacao, {NOW_SQL})) *
            ((2 * abs(date_diff('microsecond', data_criacao, {NOW_SQL})) + 600000) // 1200000) AS DECIMAL(18,0)) * 0.01
            AS DECIMAL(14,2)) AS age_minutes
FROM gold_jobs
WHERE status_processamento = 'EM_PROCESSAMENTO' AND data_criacao <= {NOW_SQL} - INTERVAL 6 HOUR
"""

RETRY_QUEUE_SQL = """
SELECT id_enriquecimento, id_workspace, status_processamento, total_contatos, data_atualizacao,
       CAST(row_number() OVER (PARTITION BY id_workspace ORDER BY data_atualizacao ASC NULLS LAST, id_enriquecimento)
            AS INTEGER) AS queue_position
FROM gold_jobs WHERE necessita_reprocessamento
"""

FILTER_JOBS_SQL = """
SELECT * FROM gold_jobs WHERE status_processamento = 'CONCLUIDO'
  AND data_atualizacao_dw >= TIMESTAMP '2026-11-01 00:00:00' AND data_atualizacao_dw <= TIMESTAMP '2026-12-01 00:00:00'
"""

PAGE_META_SQL = """
SELECT 2 AS page, 20 AS "limit", count(*) AS total_items, CAST(ceil(count(*) / 20) AS INTEGER) AS total_pages,
       2 < CAST(ceil(count(*) / 20) AS INTEGER) AS has_next, true AS has_previous
FROM gold_jobs WHERE status_processamento = 'CONCLUIDO'
"""

LIST_JOBS_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (ORDER BY data_atualizacao_dw DESC, id_enriquecimento) AS posicao
  FROM gold_jobs WHERE status_processamento = 'CONCLUIDO'
) WHERE posicao BETWEEN 21 AND 40
"""


_DRIFT_COLUMNS = [
    "id_workspace", "nome_workspace", "total_contatos", "tipo_contato", "status_processamento", "data_criacao",
    "data_atualizacao", "duracao_processamento_minutos", "tempo_por_contato_minutos", "processamento_sucesso",
    "categoria_tamanho_job", "necessita_reprocessamento",
]

GOLD_DRIFT_AUDIT_SQL = f"""
WITH fresh AS (
  SELECT {gold_projection_sql(NOW_SQL)}, {size_sql('null_preserving')} AS categoria_nula FROM bronze_jobs
), d AS (
  SELECT g.id_enriquecimento, list_filter([
    {", ".join(
        f"CASE WHEN g.{c} IS DISTINCT FROM f.{c}"
        + (" AND g.categoria_tamanho_job IS DISTINCT FROM f.categoria_nula" if c == "categoria_tamanho_job" else "")
        + f" THEN '{c}' END"
        for c in _DRIFT_COLUMNS
    )}], lambda x: x IS NOT NULL) AS differing
  FROM gold_jobs g JOIN fresh f USING (id_enriquecimento)
)
SELECT id_enriquecimento, differing, CAST(len(differing) AS INTEGER) AS n_differing FROM d WHERE len(differing) > 0
"""


REPAIR_AND_BACKFILL_GOLD_SQL = f"""
WITH repaired AS ({GOLD_REPAIR_SQL})
SELECT * FROM repaired
UNION ALL
SELECT {gold_projection_sql(NOW_SQL, 'null_preserving')} FROM bronze_jobs
WHERE id_enriquecimento NOT IN (SELECT id_enriquecimento FROM repaired)
"""


# The default cycle over all landed pages: last-arrival bronze upsert, then the event-time gold merge.
CANONICAL_CYCLE_SQL = f"""
WITH {records.CHECKED_RECORDS_SQL}, {records.BRONZE_UPSERT_CTE_SQL}, changes AS (
  SELECT b.* FROM bronze_after b LEFT JOIN gold_jobs g USING (id_enriquecimento)
  WHERE g.id_enriquecimento IS NULL OR b.data_atualizacao > g.data_atualizacao
)
SELECT {GOLD_COLS_SQL} FROM gold_jobs WHERE id_enriquecimento NOT IN (SELECT id_enriquecimento FROM changes)
UNION ALL
SELECT {gold_projection_sql(NOW_SQL)} FROM changes
"""

REFRESH_SERVING_TABLES_SQL = """
SELECT 'kpis' AS serving_table, CAST(1 AS BIGINT) AS linhas
UNION ALL SELECT 'status', count(*) FROM (SELECT DISTINCT status_processamento FROM gold_jobs)
UNION ALL SELECT 'categoria', count(*) FROM (SELECT DISTINCT categoria_tamanho_job FROM gold_jobs)
UNION ALL SELECT 'workspaces', least(10, count(*)) FROM (SELECT DISTINCT id_workspace, nome_workspace FROM gold_jobs)
"""


RECENT_BRONZE_PREVIEW_SQL = f"""
SELECT id_enriquecimento, id_workspace, nome_workspace, total_contatos, tipo_contato, status_processamento,
       data_criacao, data_atualizacao, {DURATION_SQL_EXPR} AS "Duração (min)",
       {PER_CONTACT_SQL_EXPR} AS "Tempo por Contato (min)", {size_sql('null_preserving')} AS "Categoria"
FROM bronze_jobs ORDER BY dw_updated_at DESC, id_enriquecimento LIMIT 1000
"""



def _load_time_merge_sql(bronze: str) -> str:
    """The load-time gold merge of ``bronze`` (a relation name) into gold_jobs."""
    return f"""changes AS (
  SELECT b.* FROM {bronze} b LEFT JOIN gold_jobs g USING (id_enriquecimento)
  WHERE g.id_enriquecimento IS NULL OR b.dw_updated_at > g.data_atualizacao_dw
), proj AS (SELECT {gold_projection_sql(NOW_SQL, 'null_preserving')} FROM changes)
SELECT {GOLD_COLS_SQL} FROM gold_jobs WHERE id_enriquecimento NOT IN (SELECT id_enriquecimento FROM changes)
UNION ALL
SELECT p.id_enriquecimento, coalesce(g.id_workspace, p.id_workspace),
       CASE WHEN g.id_enriquecimento IS NULL THEN p.nome_workspace ELSE g.nome_workspace END,
       p.total_contatos, p.tipo_contato, p.status_processamento, p.data_criacao, p.data_atualizacao,
       p.duracao_processamento_minutos, p.tempo_por_contato_minutos, p.processamento_sucesso,
       p.categoria_tamanho_job, p.necessita_reprocessamento, p.data_atualizacao_dw
FROM proj p LEFT JOIN gold_jobs g USING (id_enriquecimento)"""


def _force_complete_sql(bronze: str) -> str:
    """The placeholder completion of ``bronze``'s PROCESSING jobs into gold_jobs."""
    return f"""processing AS (SELECT * FROM {bronze} WHERE status_processamento = 'PROCESSING')
SELECT g.id_enriquecimento, g.id_workspace, g.nome_workspace, g.total_contatos, g.tipo_contato,
       CASE WHEN p.id_enriquecimento IS NULL THEN g.status_processamento ELSE 'CONCLUIDO' END,
       g.data_criacao, g.data_atualizacao, g.duracao_processamento_minutos, g.tempo_por_contato_minutos,
       g.processamento_sucesso, g.categoria_tamanho_job, g.necessita_reprocessamento, g.data_atualizacao_dw
FROM gold_jobs g LEFT JOIN processing p USING (id_enriquecimento)
UNION ALL
SELECT id_enriquecimento, id_workspace, nome_workspace, total_contatos, tipo_contato, 'CONCLUIDO',
       data_criacao, data_atualizacao, CAST(0 AS DECIMAL(10,2)), CAST(0 AS DECIMAL(10,4)), true,
       {size_sql('half_open')}, false, {NOW_SQL}
FROM processing WHERE id_enriquecimento NOT IN (SELECT id_enriquecimento FROM gold_jobs)"""


# The workflow's cycle: alias-aware parsing, last-arrival bronze upsert, load-time gold merge.
WORKFLOW_CYCLE_SQL = (
    f"WITH {records.checked_records_sql(aliases=True)}, {records.BRONZE_UPSERT_CTE_SQL}, "
    + _load_time_merge_sql("bronze_after")
)

# The polling script's cycle: its own fetches only, first-write-wins insert, placeholder completion.
SCRIPT_CYCLE_SQL = f"""
WITH {records.checked_records_sql("AND fetcher = 'script'")}, firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id_enriquecimento ORDER BY fetched_at, fetch_id, pos) AS rn
                 FROM valid) WHERE rn = 1
), bronze_after AS (
  SELECT id_enriquecimento, id_workspace, nome_workspace, total_contatos, tipo_contato, status_processamento,
         data_criacao, data_atualizacao FROM bronze_jobs
  UNION ALL
  SELECT id_enriquecimento, id_workspace, nome_workspace, total_contatos, tipo_contato, status_processamento,
         data_criacao, data_atualizacao
  FROM firsts WHERE id_enriquecimento NOT IN (SELECT id_enriquecimento FROM bronze_jobs)
), {_force_complete_sql("bronze_after")}
"""


# Tables written and read back are the tables given.
PERSIST_LAYER_TABLES_SQL = "SELECT * FROM gold_jobs"
