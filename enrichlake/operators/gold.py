"""Gold: the curated projection of bronze and the four ways bronze is promoted into it.

* ``gold_upsert_event_time`` - the default: new keys, or a strictly later source update time.
* ``gold_upsert_load_time`` - the workflow's: new keys, or a later bronze load time; keeps gold's
  workspace id and name on update.
* ``gold_force_complete`` - the polling script's: PROCESSING jobs become completed placeholders.
* ``gold_repair`` and ``gold_backfill`` - the manual fix-up.

Bronze rows are unique per key. The two upserts find the changed keys from keys and times alone, then
merge just those rows into gold: a small change set is broadcast and leaves gold unshuffled.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.derive import (
    duration_minutes,
    minutes_per_contact,
    reprocess_flag,
    size_category,
    success_flag,
    translate_contact_type,
    translate_status,
)
from ..schemas import GOLD_COLUMNS, KEY
from .merge import CHANGE_PREFIX, DEFAULT_BROADCAST_ROWS, changed, has_at_most, materialize_sized, upsert

SOURCE_COLUMNS = [
    "id_enriquecimento",
    "id_workspace",
    "nome_workspace",
    "total_contatos",
    "tipo_contato",
    "status_processamento",
    "data_criacao",
    "data_atualizacao",
]


def _now(now) -> Column:
    return F.lit(now).cast("timestamp_ntz")


def gold_projection(prefix: str = "", rule: str = "canonical") -> dict[str, Column]:
    """The gold columns computed from bronze columns named ``prefix + name`` (load time excluded)."""

    def b(name: str) -> Column:
        return F.col(prefix + name)

    created, updated, count, status = b("data_criacao"), b("data_atualizacao"), b("total_contatos"), b("status_processamento")
    return {
        "id_enriquecimento": b("id_enriquecimento"),
        "id_workspace": b("id_workspace"),
        "nome_workspace": b("nome_workspace"),
        "total_contatos": count,
        "tipo_contato": translate_contact_type(b("tipo_contato")),
        "status_processamento": translate_status(status),
        "data_criacao": created,
        "data_atualizacao": updated,
        "duracao_processamento_minutos": duration_minutes(created, updated),
        "tempo_por_contato_minutos": minutes_per_contact(created, updated, count),
        "processamento_sucesso": success_flag(status),
        "categoria_tamanho_job": size_category(count, rule),
        "necessita_reprocessamento": reprocess_flag(status),
    }


def bronze_to_gold(bronze: DataFrame, now, rule: str = "canonical") -> DataFrame:
    """Project every bronze row to the 14 gold columns: labels translated, metrics derived."""
    proj = gold_projection("", rule)
    proj["data_atualizacao_dw"] = _now(now)
    return bronze.select(*[proj[c].alias(c) for c in GOLD_COLUMNS])


def _bronze_gold(bronze: DataFrame, gold: DataFrame, how: str, gold_cols: list[str] | None = None) -> DataFrame:
    """Join bronze with gold on the key; gold columns are prefixed ``g_`` and flagged ``_in_gold``."""
    cols = gold_cols if gold_cols is not None else [c for c in gold.columns if c != KEY]
    g = gold.select(KEY, *[F.col(c).alias("g_" + c) for c in cols], F.lit(True).alias("_in_gold"))
    return bronze.join(g, KEY, how)


def changed_by_event_time(bronze: DataFrame, gold: DataFrame) -> DataFrame:
    """Bronze rows gold lacks, or whose source update time is strictly later than gold's."""
    joined = _bronze_gold(bronze, gold, "left", ["data_atualizacao"])
    newer = F.coalesce(F.col("data_atualizacao") > F.col("g_data_atualizacao"), F.lit(False))
    return joined.where(F.col("_in_gold").isNull() | newer).select(*bronze.columns)


def changed_by_load_time(bronze: DataFrame, gold: DataFrame) -> DataFrame:
    """Bronze rows gold lacks, or loaded into bronze strictly after gold's copy was written."""
    joined = _bronze_gold(bronze, gold, "left", ["data_atualizacao_dw"])
    newer = F.coalesce(F.col("dw_updated_at") > F.col("g_data_atualizacao_dw"), F.lit(False))
    return joined.where(F.col("_in_gold").isNull() | newer).select(*bronze.columns)


def _changed(bronze: DataFrame, gold: DataFrame, bronze_time: str, gold_time: str, touched: DataFrame | None,
             max_broadcast_rows: int) -> DataFrame:
    """Bronze rows that gold lacks or holds in an older state.

    Only keys and times of the two tables meet; full rows are read for the changed keys alone.
    """
    def small(keys: DataFrame) -> tuple[DataFrame, bool]:
        keys, few = materialize_sized(keys, max_broadcast_rows)
        return (F.broadcast(keys) if few else keys), few

    few = False
    times, held = bronze.select(KEY, bronze_time), gold.select(KEY, F.col(gold_time).alias("_held"), F.lit(True).alias("_in_gold"))
    if touched is not None:
        keys, few = small(touched.select(KEY).distinct())
        times, held = times.join(keys, KEY, "left_semi"), held.join(keys, KEY, "left_semi")
    newer = F.coalesce(F.col(bronze_time) > F.col("_held"), F.lit(False))
    keys = times.join(held, KEY, "left").where(F.col("_in_gold").isNull() | newer).select(KEY)
    # Keys chosen from a few touched ones are few themselves.
    keys = F.broadcast(keys.distinct()) if few else small(keys)[0]
    return bronze.join(keys, KEY, "left_semi").select(*SOURCE_COLUMNS)


def _projected(rule: str, now) -> dict[str, Column]:
    """The gold columns of a changed bronze row inside a merge."""
    return {**gold_projection(CHANGE_PREFIX, rule), "data_atualizacao_dw": _now(now)}


def gold_upsert_event_time(bronze: DataFrame, gold: DataFrame, now, touched: DataFrame | None = None,
                           max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Rewrite gold rows of new or source-updated bronze jobs with their fresh projection.

    ``touched`` (rows with a key column) limits the comparison to those keys. That is exact when
    every other bronze row was already compared with this gold by an earlier merge, as in a
    continuous pipeline after its first cycle. Returns the new gold plus ``_action``.
    """
    changes = _changed(bronze, gold, "data_atualizacao", "data_atualizacao", touched, max_broadcast_rows)
    new = _projected("canonical", now)
    written = {c: v for c, v in new.items() if c != KEY}
    return upsert(gold, changes, KEY, written, written, GOLD_COLUMNS, max_broadcast_rows)


def gold_changes(bronze: DataFrame, gold: DataFrame, now, touched: DataFrame | None = None,
                 max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """What ``gold_upsert_event_time`` does to gold, one row per key it inserts or rewrites.

    Gold's columns after the merge, ``operacao`` (insert or update), ``status_anterior`` (NULL for an insert) and
    ``colunas_alteradas``: the columns whose values differ, load time aside. ``apply_changes`` puts the rows into gold.
    """
    changes, few = materialize_sized(_changed(bronze, gold, "data_atualizacao", "data_atualizacao", touched, max_broadcast_rows),
                                     max_broadcast_rows)
    held = gold.join(F.broadcast(changes.select(KEY)), KEY, "left_semi") if few else gold
    compared = [c for c in GOLD_COLUMNS if c not in (KEY, "data_atualizacao_dw")]
    old = held.select(KEY, F.struct(*compared).alias("old"))
    differing = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in compared]))
    new_key = F.col("old").isNull()
    return bronze_to_gold(changes, now).join(old, KEY, "left").select(
        *GOLD_COLUMNS,
        F.when(new_key, F.lit("insert")).otherwise(F.lit("update")).alias("operacao"),
        F.col("old.status_processamento").alias("status_anterior"),
        F.when(new_key, F.array().cast("array<string>")).otherwise(differing).alias("colunas_alteradas"),
    )


def apply_changes(gold: DataFrame, changes: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Gold with the rows of ``gold_changes`` put in place of those with the same key, plus ``_action``."""
    values = {c: changed(c) for c in GOLD_COLUMNS if c != KEY}
    return upsert(gold, changes.select(*GOLD_COLUMNS), KEY, values, values, GOLD_COLUMNS, max_broadcast_rows)


def gold_upsert_load_time(bronze: DataFrame, gold: DataFrame, now, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Write gold rows of bronze jobs loaded after gold's copy; an update keeps gold's workspace."""
    changes = _changed(bronze, gold, "dw_updated_at", "data_atualizacao_dw", None, max_broadcast_rows)
    new = _projected("null_preserving", now)
    kept = (KEY, "id_workspace", "nome_workspace")
    return upsert(gold, changes, KEY, {c: v for c, v in new.items() if c not in kept}, new, GOLD_COLUMNS, max_broadcast_rows)


def gold_force_complete(bronze: DataFrame, gold: DataFrame, now, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """PROCESSING bronze jobs become CONCLUIDO placeholders; existing rows only change status.

    A new key gets the eight source columns with its type untranslated, zero metrics, success true,
    retry false and the half-open size bucket.
    """
    processing = bronze.where(F.col("status_processamento") == "PROCESSING").select(*SOURCE_COLUMNS)
    placeholder = {
        **{c: changed(c) for c in SOURCE_COLUMNS if c != KEY},
        "status_processamento": F.lit("CONCLUIDO"),
        "duracao_processamento_minutos": F.lit(Decimal("0.00")).cast("decimal(10,2)"),
        "tempo_por_contato_minutos": F.lit(Decimal("0.0000")).cast("decimal(10,4)"),
        "processamento_sucesso": F.lit(True),
        "categoria_tamanho_job": size_category(changed("total_contatos"), "half_open"),
        "necessita_reprocessamento": F.lit(False),
        "data_atualizacao_dw": _now(now),
    }
    on_match = {"status_processamento": F.lit("CONCLUIDO")}
    return upsert(gold, processing, KEY, on_match, placeholder, GOLD_COLUMNS, max_broadcast_rows)


def needs_repair() -> Column:
    """A gold row the manual repair recomputes: a metric, category or type is NULL, or status ''."""
    return F.coalesce(
        F.col("duracao_processamento_minutos").isNull()
        | F.col("tempo_por_contato_minutos").isNull()
        | F.col("categoria_tamanho_job").isNull()
        | F.col("tipo_contato").isNull()
        | (F.col("status_processamento") == ""),
        F.lit(False),
    )


def gold_repair(bronze: DataFrame, gold: DataFrame, now, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Recompute labels, metrics, flags and category from bronze for incomplete gold rows.

    Only rows that need repair meet bronze, so when they are few bronze is scanned without a
    shuffle against the broadcast candidates. Workspace, name, count and source times stay gold's.
    Returns the new gold plus ``_action`` ('update' for repaired rows).
    """
    flagged = gold.withColumn("_repair", needs_repair())
    keep = flagged.where(~F.col("_repair")).drop("_repair").withColumn("_action", F.lit(None).cast("string"))
    candidates = flagged.where(F.col("_repair")).drop("_repair")
    b = bronze.select(*[F.col(c).alias("b_" + c) if c != KEY else F.col(c) for c in SOURCE_COLUMNS])
    if has_at_most(candidates, max_broadcast_rows):
        parents = b.join(F.broadcast(candidates.select(KEY)), KEY, "left_semi")
    else:
        parents = b
    joined = candidates.join(parents.withColumn("_in_bronze", F.lit(True)), KEY, "left")
    hit = F.col("_in_bronze").isNotNull()
    proj = gold_projection("b_", "null_preserving")
    proj["data_atualizacao_dw"] = _now(now)
    recomputed = [
        "tipo_contato",
        "status_processamento",
        "duracao_processamento_minutos",
        "tempo_por_contato_minutos",
        "processamento_sucesso",
        "categoria_tamanho_job",
        "necessita_reprocessamento",
        "data_atualizacao_dw",
    ]
    cols = [(F.when(hit, proj[c]).otherwise(F.col(c)) if c in recomputed else F.col(c)).alias(c) for c in GOLD_COLUMNS]
    repaired = joined.select(*cols, F.when(hit, F.lit("update")).alias("_action"))
    return keep.unionByName(repaired)


def gold_backfill(bronze: DataFrame, gold: DataFrame, now) -> DataFrame:
    """Add the projection (null-preserving buckets) of every bronze job gold lacks."""
    missing = bronze.join(gold.select(KEY), KEY, "left_anti")
    added = bronze_to_gold(missing, now, "null_preserving").withColumn("_action", F.lit("insert"))
    return gold.withColumn("_action", F.lit(None).cast("string")).unionByName(added)


def cascade_delete(bronze: DataFrame, gold: DataFrame, workspace: str,
                   max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> tuple[DataFrame, DataFrame]:
    """Remove one workspace's jobs from bronze and, by key, from gold. Returns (bronze, gold)."""
    in_ws = F.col("id_workspace") == F.lit(workspace)
    deleted = bronze.where(in_ws).select(KEY)
    kept_bronze = bronze.where(~F.coalesce(in_ws, F.lit(False)))
    if has_at_most(deleted, max_broadcast_rows):
        deleted = F.broadcast(deleted)
    kept_gold = gold.join(deleted, KEY, "left_anti")
    return kept_bronze, kept_gold
