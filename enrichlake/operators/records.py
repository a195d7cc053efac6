"""Feed records: field extraction, alias resolution, validation, quarantine and bronze defaults.

A record is parsed once, in a way that keeps each value's text and tells a number from a string. Validation computes every failed check at once; valid
and rejected rows are two filters over the same column, and together they are all records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import (
    is_js_falsy,
    is_uuid,
    parse_int32,
    parse_wall_clock,
    raw_fields,
    value_text,
)
from ..schemas import JOB_FIELDS
from ..sources.feed import unnest_feed_pages

# English field names the workflow accepts when the Portuguese one is falsy. id_workspace has none.
FIELD_ALIASES = {
    "id_enriquecimento": "id",
    "nome_workspace": "workspace_name",
    "total_contatos": "total_contacts",
    "tipo_contato": "contact_type",
    "status_processamento": "status",
    "data_criacao": "created_at",
    "data_atualizacao": "updated_at",
}

# Validation checks in report order: (reason, failing condition over the extracted strings).
MAX_WORKSPACE_ID, MAX_NAME, MAX_LABEL = 255, 500, 50


def _reason_checks() -> list[tuple[str, Column]]:
    key, ws = F.col("id_enriquecimento"), F.col("id_workspace")
    name, kind, status = F.col("nome_workspace"), F.col("tipo_contato"), F.col("status_processamento")
    count, created, updated = F.col("total_contatos"), F.col("data_criacao"), F.col("data_atualizacao")
    return [
        ("key_missing", key.isNull()),
        ("key_malformed", key.isNotNull() & ~is_uuid(key)),
        ("workspace_missing", ws.isNull()),
        ("workspace_too_long", F.char_length(ws) > MAX_WORKSPACE_ID),
        ("name_too_long", F.char_length(name) > MAX_NAME),
        ("type_too_long", F.char_length(kind) > MAX_LABEL),
        ("status_too_long", F.char_length(status) > MAX_LABEL),
        ("count_invalid", count.isNotNull() & F.col("_count").isNull()),
        ("created_invalid", created.isNotNull() & F.col("_created").isNull()),
        ("updated_invalid", updated.isNotNull() & F.col("_updated").isNull()),
    ]


def _fields_once(df: DataFrame, fields: dict) -> DataFrame:
    """Add computed fields through a one-row generator.

    Filters on the fields (valid or rejected) cannot be pushed beneath a generator, so the record
    is parsed once per row instead of once per reference in the filter.
    """
    keep = [c for c in df.columns if c not in fields]
    packed = F.inline(F.array(F.struct(*[expr.alias(name) for name, expr in fields.items()])))
    return df.select(*keep, packed)


def extract_fields(records: DataFrame) -> DataFrame:
    """Add the eight job fields as text, read under their Portuguese names only.

    Strings are taken unquoted, other JSON values as JSON text, explicit nulls as NULL. An absent
    ``total_contatos`` gives '0'. A record that is not a JSON object gives NULL in all eight.
    """
    df = _fields_once(records, {"_read": raw_fields(F.col("record"), JOB_FIELDS)})
    fields = {name: value_text(F.col(f"_read.{name}")) for name in JOB_FIELDS}
    # Only the count tells an absent field ('0') from an explicit null (NULL).
    absent = F.col("_read").isNotNull() & fields["total_contatos"].isNull() & ~F.array_contains(
        F.json_object_keys("record"), "total_contatos")
    fields["total_contatos"] = F.when(absent, F.lit("0")).otherwise(fields["total_contatos"])
    fields["payload_original"] = F.col("record")
    return _fields_once(df, fields).drop("_read")


def resolve_aliases(records: DataFrame) -> DataFrame:
    """Add the eight job fields as text, falling back to the English alias as the workflow does.

    When the Portuguese field is absent, null, false, numeric zero or '', its alias is taken as is
    (even if falsy); with no alias the field is NULL. id_workspace has no alias.
    """
    df = _fields_once(records, {"_read": raw_fields(F.col("record"), [*JOB_FIELDS, *FIELD_ALIASES.values()])})
    fields = {}
    for name in JOB_FIELDS:
        value = F.col(f"_read.{name}")
        if name in FIELD_ALIASES:
            value = F.when(is_js_falsy(value), F.col(f"_read.{FIELD_ALIASES[name]}")).otherwise(value)
        fields[name] = value_text(value)
    return _fields_once(df, fields).drop("_read")


def with_reasons(extracted: DataFrame) -> DataFrame:
    """Add ``reasons`` (every failed bronze constraint, each once, in report order) and the typed
    count and timestamps, computed once per row."""
    typed = _fields_once(
        extracted,
        {
            "_count": parse_int32(F.col("total_contatos")),
            "_created": parse_wall_clock(F.col("data_criacao")),
            "_updated": parse_wall_clock(F.col("data_atualizacao")),
        },
    )
    checks = [F.when(failed, F.lit(reason)) for reason, failed in _reason_checks()]
    return _fields_once(typed, {"reasons": F.array_compact(F.array(*checks))})


def typed_valid(checked: DataFrame) -> DataFrame:
    """Rows without reasons, typed: key lower-cased, count as int, timestamps as wall clock."""
    return checked.where(F.size("reasons") == 0).withColumns(
        {
            "id_enriquecimento": F.lower("id_enriquecimento"),
            "total_contatos": F.col("_count"),
            "data_criacao": F.col("_created"),
            "data_atualizacao": F.col("_updated"),
        }
    ).drop("_count", "_created", "_updated")


def rejected(checked: DataFrame) -> DataFrame:
    """Rows with at least one reason."""
    return checked.where(F.size("reasons") > 0).drop("_count", "_created", "_updated")


def stamp_defaults(valid: DataFrame, now) -> DataFrame:
    """Add the control columns of a fresh bronze insert: not promoted, loaded at ``now``."""
    ts = F.lit(now).cast("timestamp_ntz")
    return valid.withColumns({"processado_gold": F.lit(False), "dw_ingested_at": ts, "dw_updated_at": ts})


# --- Whole-feed entry points ---------------------------------------------------------------------

_META = ["fetch_id", "batch_id", "fetched_at", "pos"]


def parse_feed(pages: DataFrame, aliases: bool = False) -> DataFrame:
    """Unnest, extract and check every record of the landed pages.

    Keeps fetch_id, batch_id, fetched_at and pos beside the fields, payload and ``reasons``, so the
    merges can order records by arrival. With ``aliases`` the workflow's alias fallback is used and
    no payload is kept.
    """
    records = unnest_feed_pages(pages).select(*_META, "record")
    fields = resolve_aliases(records).withColumn("payload_original", F.lit(None).cast("string")) \
        if aliases else extract_fields(records)
    return with_reasons(fields.select(*_META, *JOB_FIELDS, "payload_original"))


def extract_records(pages: DataFrame) -> DataFrame:
    """The eight fields of every feed record as text, plus its payload, keyed by (fetch_id, pos)."""
    records = unnest_feed_pages(pages).select("fetch_id", "pos", "record")
    return extract_fields(records).select("fetch_id", "pos", *JOB_FIELDS, "payload_original")


def resolve_field_aliases(pages: DataFrame) -> DataFrame:
    """The eight fields of every feed record, with the workflow's English-alias fallback."""
    records = unnest_feed_pages(pages).select("fetch_id", "pos", "record")
    return resolve_aliases(records).select("fetch_id", "pos", *JOB_FIELDS)


def validate_records(pages: DataFrame) -> DataFrame:
    """The feed records that the bronze constraints accept, typed, with a lower-cased key."""
    return typed_valid(parse_feed(pages)).select("fetch_id", "pos", *JOB_FIELDS, "payload_original")


def quarantine_rejects(pages: DataFrame) -> DataFrame:
    """The feed records that fail validation, each with every reason it failed."""
    return rejected(parse_feed(pages)).select("fetch_id", "pos", "batch_id", "payload_original", "reasons")


def stamp_bronze_defaults(pages: DataFrame, now) -> DataFrame:
    """Valid feed records with the control columns of a fresh bronze insert."""
    return stamp_defaults(validate_records(pages), now)


# --- Expected-result SQL (DuckDB), used by the tests ---------------------------------------------
# ``CHECKED_RECORDS_SQL`` is a set of CTEs ending in ``checked``: one row per record of every 200
# page with the eight fields as text, the failed checks, and the typed values.

_FIELD_SQL = "json_extract_string(doc, '$.{f}') AS {f}"
_TS_SQL = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}"
    "(\\.[0-9]{{1,6}})?(Z|[+-][0-9]{{2}}:[0-9]{{2}})?') AND substr({c}, 1, 4) <> '0000' "
    "THEN TRY_CAST(regexp_replace(replace({c}, 'T', ' '), '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$', '') AS TIMESTAMP) END"
)

_FIELDS_SQL = f"""
  SELECT fetch_id, batch_id, fetched_at, pos, rec,
         {_FIELD_SQL.format(f="id_enriquecimento")}, {_FIELD_SQL.format(f="id_workspace")},
         {_FIELD_SQL.format(f="nome_workspace")},
         CASE WHEN doc IS NOT NULL THEN CASE WHEN json_exists(doc, '$.total_contatos')
              THEN json_extract_string(doc, '$.total_contatos') ELSE '0' END END AS total_contatos,
         {_FIELD_SQL.format(f="tipo_contato")}, {_FIELD_SQL.format(f="status_processamento")},
         {_FIELD_SQL.format(f="data_criacao")}, {_FIELD_SQL.format(f="data_atualizacao")}
  FROM parsed
"""

def _alias_field_sql(field: str, alias: str | None) -> str:
    value = f"json_extract_string(doc, '$.{field}')"
    if alias is None:
        return f"{value} AS {field}"
    kind = f"json_type(doc, '$.{field}')"
    falsy = (
        f"(NOT coalesce(json_exists(doc, '$.{field}'), false) OR {kind} = 'NULL' "
        f"OR ({kind} = 'BOOLEAN' AND {value} = 'false') OR ({kind} = 'VARCHAR' AND {value} = '') "
        f"OR ({kind} IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST({value} AS DOUBLE) = 0))"
    )
    return f"CASE WHEN {falsy} THEN json_extract_string(doc, '$.{alias}') ELSE {value} END AS {field}"


_ALIAS_FIELDS_SQL = f"""
  SELECT fetch_id, batch_id, fetched_at, pos, rec,
         {", ".join(_alias_field_sql(f, FIELD_ALIASES.get(f)) for f in JOB_FIELDS)}
  FROM parsed
"""

def checked_records_sql(page_filter: str = "", aliases: bool = False) -> str:
    """CTEs ending in ``checked`` and ``valid`` for the 200 pages matching ``page_filter``."""
    fields = _ALIAS_FIELDS_SQL if aliases else _FIELDS_SQL
    return f"""
raw AS (
  SELECT fetch_id, batch_id, fetched_at, CAST(generate_subscripts(data, 1) - 1 AS INTEGER) AS pos, unnest(data) AS rec
  FROM feed_pages WHERE http_status = 200 AND data IS NOT NULL {page_filter}
), parsed AS (
  SELECT *, CASE WHEN json_type(CASE WHEN json_valid(rec) THEN rec END) = 'OBJECT' THEN rec END AS doc FROM raw
), fields AS ({fields}), typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(total_contatos, '[+-]?[0-9]+') THEN TRY_CAST(total_contatos AS INTEGER) END AS n,
         {_TS_SQL.format(c="data_criacao")} AS created, {_TS_SQL.format(c="data_atualizacao")} AS updated
  FROM fields
), checked AS (
  SELECT *, list_filter([
    CASE WHEN id_enriquecimento IS NULL THEN 'key_missing' END,
    CASE WHEN NOT regexp_full_match(lower(id_enriquecimento),
      '[0-9a-f]{{8}}-[0-9a-f]{{4}}-[0-9a-f]{{4}}-[0-9a-f]{{4}}-[0-9a-f]{{12}}') THEN 'key_malformed' END,
    CASE WHEN id_workspace IS NULL THEN 'workspace_missing' END,
    CASE WHEN length(id_workspace) > 255 THEN 'workspace_too_long' END,
    CASE WHEN length(nome_workspace) > 500 THEN 'name_too_long' END,
    CASE WHEN length(tipo_contato) > 50 THEN 'type_too_long' END,
    CASE WHEN length(status_processamento) > 50 THEN 'status_too_long' END,
    CASE WHEN total_contatos IS NOT NULL AND n IS NULL THEN 'count_invalid' END,
    CASE WHEN data_criacao IS NOT NULL AND created IS NULL THEN 'created_invalid' END,
    CASE WHEN data_atualizacao IS NOT NULL AND updated IS NULL THEN 'updated_invalid' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM typed
), valid AS (
  SELECT fetch_id, batch_id, fetched_at, pos, lower(id_enriquecimento) AS id_enriquecimento, id_workspace,
         nome_workspace, n AS total_contatos, tipo_contato, status_processamento, created AS data_criacao,
         updated AS data_atualizacao,
         {'NULL' if aliases else 'rec'} AS payload_original
  FROM checked WHERE len(reasons) = 0
)"""


CHECKED_RECORDS_SQL = checked_records_sql()

EXTRACT_RECORDS_SQL = f"""
WITH {CHECKED_RECORDS_SQL}
SELECT fetch_id, pos, id_enriquecimento, id_workspace, nome_workspace, total_contatos, tipo_contato,
       status_processamento, data_criacao, data_atualizacao, rec AS payload_original
FROM fields
"""

VALIDATE_RECORDS_SQL = f"""
WITH {CHECKED_RECORDS_SQL}
SELECT fetch_id, pos, id_enriquecimento, id_workspace, nome_workspace, total_contatos, tipo_contato,
       status_processamento, data_criacao, data_atualizacao, payload_original
FROM valid
"""

QUARANTINE_REJECTS_SQL = f"""
WITH {CHECKED_RECORDS_SQL}
SELECT fetch_id, pos, batch_id, rec AS payload_original, reasons FROM checked WHERE len(reasons) > 0
"""

STAMP_BRONZE_DEFAULTS_SQL = f"""
WITH {CHECKED_RECORDS_SQL}
SELECT fetch_id, pos, id_enriquecimento, id_workspace, nome_workspace, total_contatos, tipo_contato,
       status_processamento, data_criacao, data_atualizacao, payload_original, false AS processado_gold,
       TIMESTAMP '2026-12-08 00:00:00' AS dw_ingested_at, TIMESTAMP '2026-12-08 00:00:00' AS dw_updated_at
FROM valid
"""

_NOW_SQL = "TIMESTAMP '2026-12-08 00:00:00'"
_BRONZE_COLS_SQL = (
    "id_enriquecimento, id_workspace, nome_workspace, total_contatos, tipo_contato, status_processamento, "
    "data_criacao, data_atualizacao, payload_original, processado_gold, dw_ingested_at, dw_updated_at"
)
_ARRIVAL_SQL = "fetched_at, fetch_id, pos"
_ARRIVAL_DESC_SQL = "fetched_at DESC, fetch_id DESC, pos DESC"

BRONZE_INSERT_NEW_SQL = f"""
WITH {CHECKED_RECORDS_SQL}, firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id_enriquecimento ORDER BY {_ARRIVAL_SQL}) AS rn FROM valid)
  WHERE rn = 1
)
SELECT {_BRONZE_COLS_SQL} FROM bronze_jobs
UNION ALL
SELECT id_enriquecimento, id_workspace, nome_workspace, total_contatos, tipo_contato, status_processamento,
       data_criacao, data_atualizacao, payload_original, false, {_NOW_SQL}, {_NOW_SQL}
FROM firsts WHERE id_enriquecimento NOT IN (SELECT id_enriquecimento FROM bronze_jobs)
"""

# CTEs after ``CHECKED_RECORDS_SQL`` ending in ``bronze_after``: bronze after the last-arrival upsert.
BRONZE_UPSERT_CTE_SQL = f"""
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY id_enriquecimento ORDER BY {_ARRIVAL_SQL}) AS r_first,
         row_number() OVER (PARTITION BY id_enriquecimento ORDER BY {_ARRIVAL_DESC_SQL}) AS r_last
  FROM valid
), firsts AS (SELECT id_enriquecimento, id_workspace, data_criacao FROM ordered WHERE r_first = 1),
lasts AS (
  SELECT id_enriquecimento, nome_workspace, total_contatos, tipo_contato, status_processamento, data_atualizacao
  FROM ordered WHERE r_last = 1
), bronze_after AS (
  SELECT b.id_enriquecimento, b.id_workspace,
         CASE WHEN l.id_enriquecimento IS NULL THEN b.nome_workspace ELSE l.nome_workspace END AS nome_workspace,
         CASE WHEN l.id_enriquecimento IS NULL THEN b.total_contatos ELSE l.total_contatos END AS total_contatos,
         CASE WHEN l.id_enriquecimento IS NULL THEN b.tipo_contato ELSE l.tipo_contato END AS tipo_contato,
         CASE WHEN l.id_enriquecimento IS NULL THEN b.status_processamento ELSE l.status_processamento END
           AS status_processamento,
         b.data_criacao,
         CASE WHEN l.id_enriquecimento IS NULL THEN b.data_atualizacao ELSE l.data_atualizacao END AS data_atualizacao,
         b.payload_original, b.processado_gold, b.dw_ingested_at,
         CASE WHEN l.id_enriquecimento IS NULL THEN b.dw_updated_at ELSE {_NOW_SQL} END AS dw_updated_at
  FROM bronze_jobs b LEFT JOIN lasts l USING (id_enriquecimento)
  UNION ALL
  SELECT l.id_enriquecimento, f.id_workspace, l.nome_workspace, l.total_contatos, l.tipo_contato,
         l.status_processamento, f.data_criacao, l.data_atualizacao, NULL, false, {_NOW_SQL}, {_NOW_SQL}
  FROM lasts l JOIN firsts f USING (id_enriquecimento)
  WHERE l.id_enriquecimento NOT IN (SELECT id_enriquecimento FROM bronze_jobs)
)"""

BRONZE_UPSERT_SQL = f"WITH {CHECKED_RECORDS_SQL}, {BRONZE_UPSERT_CTE_SQL} SELECT * FROM bronze_after"

LATE_UPDATES_SQL = f"""
WITH {CHECKED_RECORDS_SQL}
SELECT v.fetch_id, v.pos, v.id_enriquecimento, b.data_atualizacao AS bronze_atualizacao,
       v.data_atualizacao AS record_atualizacao,
       CAST(CAST((2 * date_diff('microsecond', v.data_atualizacao, b.data_atualizacao) + 600000) // 1200000
            AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS lag_minutes,
       v.status_processamento AS record_status, b.status_processamento AS bronze_status
FROM valid v JOIN bronze_jobs b USING (id_enriquecimento)
WHERE v.data_atualizacao < b.data_atualizacao
"""

LATEST_FEED_STATE_SQL = f"""
WITH {CHECKED_RECORDS_SQL}, ordered AS (
  SELECT *, row_number() OVER (PARTITION BY id_enriquecimento ORDER BY {_ARRIVAL_DESC_SQL}) AS rn,
         count(*) OVER (PARTITION BY id_enriquecimento) AS deliveries,
         min(fetched_at) OVER (PARTITION BY id_enriquecimento) AS first_fetched_at
  FROM valid
)
SELECT id_enriquecimento, id_workspace, nome_workspace, total_contatos, tipo_contato, status_processamento,
       data_criacao, data_atualizacao, deliveries, first_fetched_at
FROM ordered WHERE rn = 1
"""

DUPLICATE_FEED_RECORDS_SQL = f"""
WITH {CHECKED_RECORDS_SQL}
SELECT id_enriquecimento, count(*) AS deliveries, count(DISTINCT payload_original) AS distinct_texts,
       count(DISTINCT {{'s': status_processamento, 'u': data_atualizacao}}) AS distinct_states,
       min(fetched_at) AS first_arrival, max(fetched_at) AS last_arrival,
       id_enriquecimento IN (SELECT id_enriquecimento FROM bronze_jobs) AS in_bronze
FROM valid GROUP BY id_enriquecimento HAVING count(*) >= 2
"""

REJECT_REASON_SUMMARY_SQL = f"""
WITH {CHECKED_RECORDS_SQL}, per_batch AS (SELECT batch_id, count(*) AS all_n FROM checked GROUP BY batch_id),
reasons AS (SELECT batch_id, unnest(reasons) AS reason FROM checked WHERE len(reasons) > 0)
SELECT r.batch_id, r.reason, count(*) AS rejected,
       CAST(CAST((2 * 10000 * count(*) + any_value(p.all_n)) // (2 * any_value(p.all_n)) AS DECIMAL(18,0)) * 0.01
            AS DECIMAL(5,2)) AS share
FROM reasons r JOIN per_batch p USING (batch_id) GROUP BY r.batch_id, r.reason
"""

_HISTORY_SQL = """
states AS (
  SELECT id_enriquecimento, status_processamento, data_atualizacao,
         {'src': 0, 't': NULL::TIMESTAMP, 'f': NULL::BIGINT, 'p': NULL::INTEGER} AS seen FROM bronze_jobs
  UNION ALL
  SELECT id_enriquecimento, status_processamento, data_atualizacao,
         {'src': 1, 't': fetched_at, 'f': fetch_id, 'p': pos} FROM valid
), distinct_states AS (
  SELECT id_enriquecimento, status_processamento, data_atualizacao, min(seen) AS seen
  FROM states GROUP BY id_enriquecimento, status_processamento, data_atualizacao
), versions AS (
  SELECT *, row_number() OVER w AS version, lead(data_atualizacao) OVER w AS valid_to,
         count(*) OVER (PARTITION BY id_enriquecimento) AS n
  FROM distinct_states
  WINDOW w AS (PARTITION BY id_enriquecimento ORDER BY data_atualizacao ASC NULLS LAST, seen)
)"""

JOB_STATUS_HISTORY_SQL = f"""
WITH {CHECKED_RECORDS_SQL}, {_HISTORY_SQL}
SELECT id_enriquecimento, CAST(version AS INTEGER) AS version, status_processamento,
       data_atualizacao AS valid_from, valid_to, version = n AS is_current
FROM versions
"""

STATUS_TRANSITIONS_SQL = f"""
WITH {CHECKED_RECORDS_SQL}, {_HISTORY_SQL}, pairs AS (
  SELECT id_enriquecimento, status_processamento AS from_status,
         lead(status_processamento) OVER w AS to_status, lead(version) OVER w AS next_version
  FROM versions WINDOW w AS (PARTITION BY id_enriquecimento ORDER BY version)
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT id_enriquecimento) AS jobs
FROM pairs WHERE next_version IS NOT NULL GROUP BY from_status, to_status
"""

WORKSPACE_RENAMES_SQL = f"""
WITH {CHECKED_RECORDS_SQL}, seen AS (
  SELECT id_workspace, nome_workspace, lower(id_enriquecimento) AS k FROM bronze_jobs
  UNION ALL SELECT id_workspace, nome_workspace, lower(id_enriquecimento) FROM gold_jobs
  UNION ALL SELECT id_workspace, nome_workspace, id_enriquecimento FROM valid
), names AS (
  SELECT id_workspace, list_sort(list(DISTINCT nome_workspace)) AS names
  FROM seen WHERE nome_workspace IS NOT NULL GROUP BY id_workspace
), jobs AS (SELECT id_workspace, count(DISTINCT k) AS jobs FROM seen GROUP BY id_workspace)
SELECT n.id_workspace, n.names, CAST(len(n.names) AS BIGINT) AS n_names, j.jobs
FROM names n JOIN jobs j USING (id_workspace) WHERE len(n.names) >= 2
"""

WORKSPACE_ACTIVITY_SESSIONS_SQL = f"""
WITH {CHECKED_RECORDS_SQL}, r AS (
  SELECT id_workspace, id_enriquecimento, data_atualizacao AS t FROM valid WHERE data_atualizacao IS NOT NULL
), g AS (
  SELECT *, CASE WHEN lag(t) OVER w IS NULL OR date_diff('microsecond', lag(t) OVER w, t) > 1800000000
                 THEN 1 ELSE 0 END AS starts
  FROM r WINDOW w AS (PARTITION BY id_workspace ORDER BY t)
), s AS (
  SELECT *, sum(starts) OVER (PARTITION BY id_workspace ORDER BY t, starts DESC
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM g
)
SELECT id_workspace, min(t) AS session_start, max(t) AS session_end, count(*) AS records,
       count(DISTINCT id_enriquecimento) AS jobs
FROM s GROUP BY id_workspace, session
"""

PAYLOAD_FIELD_DRIFT_SQL = f"""
WITH {CHECKED_RECORDS_SQL}, objects AS (SELECT json_keys(doc) AS keys FROM parsed WHERE doc IS NOT NULL),
total AS (SELECT count(*) AS n FROM objects),
field_names AS (SELECT unnest(list_distinct(keys)) AS field FROM objects)
SELECT field, count(*) AS records,
       CAST(CAST((2 * 10000 * count(*) + any_value(total.n)) // (2 * any_value(total.n)) AS DECIMAL(18,0)) * 0.01
            AS DECIMAL(5,2)) AS share,
       CASE WHEN field IN ('id_enriquecimento', 'id_workspace', 'nome_workspace', 'total_contatos', 'tipo_contato',
                           'status_processamento', 'data_criacao', 'data_atualizacao') THEN 'primary'
            WHEN field IN ('id', 'workspace_name', 'total_contacts', 'contact_type', 'status', 'created_at',
                           'updated_at') THEN 'alias'
            ELSE 'extra' END AS kind
FROM field_names, total GROUP BY field
"""



RESOLVE_FIELD_ALIASES_SQL = f"""
WITH {CHECKED_RECORDS_SQL}
SELECT fetch_id, pos, {", ".join(_alias_field_sql(f, FIELD_ALIASES.get(f)) for f in JOB_FIELDS)}
FROM parsed
"""
