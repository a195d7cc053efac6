"""Derived gold columns: translated labels, exact metrics, flags and size buckets.

All are Column expressions over raw bronze values, so a whole projection compiles into one
code-generated stage.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from .exact import micros_between, minutes_between, rounded_quotient, units_to_decimal

# Source contact type -> gold label. Matching is exact (case and spaces count).
CONTACT_TYPE_LABELS = {"PERSON": "PESSOA", "COMPANY": "EMPRESA"}

# Source status -> gold label. Matching is exact (case and spaces count).
STATUS_LABELS = {
    "PROCESSING": "EM_PROCESSAMENTO",
    "COMPLETED": "CONCLUIDO",
    "FAILED": "FALHOU",
    "CANCELED": "CANCELADO",
}

# Size bucket labels, smallest first.
SIZE_BUCKETS = ["PEQUENO", "MEDIO", "GRANDE", "MUITO_GRANDE"]

# Inclusive upper bounds of PEQUENO, MEDIO and GRANDE under each sizing rule, and the bucket of a
# NULL count. ``canonical`` is the warehouse view's rule, ``null_preserving`` the workflow's and the
# repair's, ``half_open`` the polling script's.
SIZE_RULES = {
    "canonical": ((99, 500, 1000), "MUITO_GRANDE"),
    "null_preserving": ((99, 500, 1000), None),
    "half_open": ((99, 499, 999), "MUITO_GRANDE"),
}


def _translate(c: Column, labels: dict) -> Column:
    expr = None
    for source, label in labels.items():
        expr = (F.when(c == source, F.lit(label)) if expr is None else expr.when(c == source, F.lit(label)))
    return expr.otherwise(c)


def translate_contact_type(c: Column) -> Column:
    """PERSON -> PESSOA, COMPANY -> EMPRESA; any other value, and NULL, passes through."""
    return _translate(c, CONTACT_TYPE_LABELS)


def translate_status(c: Column) -> Column:
    """Source status to its gold label; unknown values, the empty string and NULL pass through."""
    return _translate(c, STATUS_LABELS)


def duration_minutes(created: Column, updated: Column) -> Column:
    """Elapsed minutes to 2 places as decimal(10,2); negative allowed; NULL if either end is NULL."""
    return minutes_between(created, updated, scale=2, precision=10)


def minutes_per_contact(created: Column, updated: Column, contacts: Column) -> Column:
    """Unrounded elapsed minutes divided by the count, to 4 places, as decimal(10,4).

    0 when the count is 0, negative or NULL (even if a timestamp is NULL); NULL when the count is
    positive and a timestamp is NULL.
    """
    per_unit = contacts.cast("long") * F.lit(6000).cast("long")
    value = units_to_decimal(rounded_quotient(micros_between(created, updated), per_unit), 4, 10)
    return F.when(contacts > 0, value).otherwise(F.lit(Decimal("0.0000")).cast("decimal(10,4)"))


def success_flag(status: Column) -> Column:
    """True when the raw status is exactly COMPLETED; NULL for a NULL status."""
    return status == F.lit("COMPLETED")


def reprocess_flag(status: Column) -> Column:
    """True when the raw status is exactly FAILED or CANCELED; NULL for a NULL status."""
    return status.isin("FAILED", "CANCELED")


def size_category(contacts: Column, rule: str = "canonical") -> Column:
    """Bucket a contact count under one of the sizing rules in ``SIZE_RULES``."""
    (small_max, medium_max, large_max), null_bucket = SIZE_RULES[rule]
    small, medium, large, huge = SIZE_BUCKETS
    expr = (
        F.when(contacts.isNull(), F.lit(null_bucket).cast("string"))
        .when(contacts <= small_max, F.lit(small))
        .when(contacts <= medium_max, F.lit(medium))
        .when(contacts <= large_max, F.lit(large))
        .otherwise(F.lit(huge))
    )
    return expr


def size_order(bucket: Column) -> Column:
    """Display order of a size bucket: 1-4 in size order, 5 for NULL, 6 for any other value."""
    expr = F.when(bucket.isNull(), F.lit(5))
    for i, label in enumerate(SIZE_BUCKETS, start=1):
        expr = expr.when(bucket == label, F.lit(i))
    return expr.otherwise(F.lit(6))


# Expected-result SQL (DuckDB) of the per-row derivations, used by the tests. Rounding is done on
# integers: for a / b with b > 0, sign(a) * ((2|a| + b) // 2b) rounds half away from zero.
DURATION_SQL_EXPR = (
    "CAST(CAST(sign(date_diff('microsecond', data_criacao, data_atualizacao)) * "
    "((2 * abs(date_diff('microsecond', data_criacao, data_atualizacao)) + 600000) // 1200000) "
    "AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2))"
)
PER_CONTACT_SQL_EXPR = (
    "CASE WHEN total_contatos > 0 THEN CAST(CAST(sign(date_diff('microsecond', data_criacao, data_atualizacao)) * "
    "((2 * abs(date_diff('microsecond', data_criacao, data_atualizacao)) + 6000 * CAST(total_contatos AS BIGINT)) "
    "// (12000 * CAST(total_contatos AS BIGINT))) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) "
    "ELSE CAST(0 AS DECIMAL(10,4)) END"
)
CONTACT_TYPE_SQL_EXPR = "CASE tipo_contato WHEN 'PERSON' THEN 'PESSOA' WHEN 'COMPANY' THEN 'EMPRESA' ELSE tipo_contato END"
STATUS_SQL_EXPR = (
    "CASE status_processamento WHEN 'PROCESSING' THEN 'EM_PROCESSAMENTO' WHEN 'COMPLETED' THEN 'CONCLUIDO' "
    "WHEN 'FAILED' THEN 'FALHOU' WHEN 'CANCELED' THEN 'CANCELADO' ELSE status_processamento END"
)


def size_sql(rule: str) -> str:
    """``size_category`` of total_contatos in SQL, built from the same ``SIZE_RULES``."""
    bounds, null_bucket = SIZE_RULES[rule]
    passed = " + ".join(f"CAST(total_contatos > {n} AS INTEGER)" for n in bounds)
    missing = f"'{null_bucket}'" if null_bucket else "NULL"
    return f"if(total_contatos IS NULL, {missing}, ({SIZE_BUCKETS!r})[1 + {passed}])"


TRANSLATE_CONTACT_TYPE_SQL = f"SELECT id_enriquecimento, tipo_contato, {CONTACT_TYPE_SQL_EXPR} AS tipo_traduzido FROM bronze_jobs"
TRANSLATE_STATUS_SQL = f"SELECT id_enriquecimento, status_processamento, {STATUS_SQL_EXPR} AS status_traduzido FROM bronze_jobs"
DURATION_MINUTES_SQL = f"SELECT id_enriquecimento, {DURATION_SQL_EXPR} AS duracao_processamento_minutos FROM bronze_jobs"
MINUTES_PER_CONTACT_SQL = f"SELECT id_enriquecimento, {PER_CONTACT_SQL_EXPR} AS tempo_por_contato_minutos FROM bronze_jobs"
SUCCESS_FLAG_SQL = "SELECT id_enriquecimento, status_processamento = 'COMPLETED' AS processamento_sucesso FROM bronze_jobs"
REPROCESS_FLAG_SQL = (
    "SELECT id_enriquecimento, status_processamento IN ('FAILED', 'CANCELED') AS necessita_reprocessamento FROM bronze_jobs"
)
SIZE_CATEGORIES_SQL = (
    f"SELECT id_enriquecimento, total_contatos, {size_sql('canonical')} AS canonical, "
    f"{size_sql('null_preserving')} AS null_preserving, {size_sql('half_open')} AS half_open FROM bronze_jobs"
)


def gold_projection_sql(now_literal: str, rule: str = "canonical") -> str:
    """SELECT list of the gold projection of bronze columns, for expected-result SQL."""
    return (
        "id_enriquecimento, id_workspace, nome_workspace, total_contatos, "
        f"{CONTACT_TYPE_SQL_EXPR} AS tipo_contato, {STATUS_SQL_EXPR} AS status_processamento, "
        "data_criacao, data_atualizacao, "
        f"{DURATION_SQL_EXPR} AS duracao_processamento_minutos, {PER_CONTACT_SQL_EXPR} AS tempo_por_contato_minutos, "
        "status_processamento = 'COMPLETED' AS processamento_sucesso, "
        f"{size_sql(rule)} AS categoria_tamanho_job, "
        "status_processamento IN ('FAILED', 'CANCELED') AS necessita_reprocessamento, "
        f"{now_literal} AS data_atualizacao_dw"
    )
