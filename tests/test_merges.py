"""Bronze and gold merges on hand-built scenarios, and their replay laws."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F
from enrichlake.operators.gold import (
    bronze_to_gold,
    gold_backfill,
    gold_force_complete,
    gold_repair,
    gold_upsert_event_time,
    gold_upsert_load_time,
)
from enrichlake.operators.audits import key_violations
from enrichlake.schemas import BRONZE

# Keys, names and times below are made up for the test.
T0 = dt.datetime(2024, 2, 1)
NOW = dt.datetime(2024, 2, 1, 0, 5)
K = [f"00000000-0000-0000-0000-{i:012d}" for i in range(10)]

BATCH = (
    "fetch_id bigint, pos int, fetched_at timestamp_ntz, id_enriquecimento string, id_workspace string, "
    "nome_workspace string, total_contatos int, tipo_contato string, status_processamento string, "
    "data_criacao timestamp_ntz, data_atualizacao timestamp_ntz, payload_original string"
)


def _bronze_row(key, name="A", status="PROCESSING", updated=T0, count=10):
    return (key, "WS000001", name, count, "PERSON", status, T0 - dt.timedelta(hours=1), updated, "{}", False, T0, T0)


def _rec(fetch, pos, key, ws="WS000001", name="A", status="COMPLETED", updated=T0, created=T0):
    return (fetch, pos, T0 + dt.timedelta(seconds=fetch), key, ws, name, 10, "PERSON", status, created, updated, "{}")


@pytest.fixture(scope="module")
def bronze(spark):
    return spark.createDataFrame([_bronze_row(K[0]), _bronze_row(K[1])], BRONZE)


def _by_key(df):
    return {r["id_enriquecimento"]: r for r in df.collect()}


def _gold_from(bronze_df, now=T0):
    return bronze_to_gold(bronze_df, now)


def test_event_time_merge(spark):
    base = spark.createDataFrame([_bronze_row(k) for k in K[:4]], BRONZE)
    gold = _gold_from(base)
    later, same, older = T0 + dt.timedelta(hours=1), T0, T0 - dt.timedelta(hours=1)
    changed = spark.createDataFrame(
        [_bronze_row(K[0], "B", "COMPLETED", later), _bronze_row(K[1], "B", "FAILED", same),
         _bronze_row(K[2], "B", "CANCELED", older), _bronze_row(K[3], "B", "COMPLETED", None),
         _bronze_row(K[4], "new")],
        BRONZE,
    )
    out = gold_upsert_event_time(changed, gold, NOW)
    rows = _by_key(out)
    assert rows[K[0]]["status_processamento"] == "CONCLUIDO" and rows[K[0]]["_action"] == "update"
    assert rows[K[1]]["status_processamento"] == "EM_PROCESSAMENTO" and rows[K[1]]["_action"] is None
    assert rows[K[2]]["_action"] is None and rows[K[3]]["_action"] is None
    assert rows[K[4]]["_action"] == "insert" and rows[K[4]]["data_atualizacao_dw"] == NOW
    again = gold_upsert_event_time(changed, out.drop("_action"), NOW)
    assert again.where(F.col("_action").isNotNull()).count() == 0


def test_load_time_merge_keeps_workspace(spark):
    base = spark.createDataFrame([_bronze_row(K[0])], BRONZE)
    gold = _gold_from(base)
    renamed = spark.createDataFrame([_bronze_row(K[0], "Renamed", "FAILED")], BRONZE).withColumn(
        "dw_updated_at", F.lit(NOW).cast("timestamp_ntz")
    ).withColumn("total_contatos", F.lit(None).cast("int"))
    row = _by_key(gold_upsert_load_time(renamed, gold, NOW))[K[0]]
    assert row["nome_workspace"] == "A" and row["status_processamento"] == "FALHOU"
    assert row["categoria_tamanho_job"] is None and row["data_atualizacao_dw"] == NOW


def test_force_complete(spark):
    base = spark.createDataFrame([_bronze_row(K[0]), _bronze_row(K[1], status="FAILED")], BRONZE)
    gold = _gold_from(base.limit(1).where(F.col("id_enriquecimento") == K[0]))
    bronze = base.unionByName(spark.createDataFrame([_bronze_row(K[2], count=500)], BRONZE))
    rows = _by_key(gold_force_complete(bronze, gold, NOW))
    assert rows[K[0]]["status_processamento"] == "CONCLUIDO"
    assert rows[K[0]]["processamento_sucesso"] is False and rows[K[0]]["data_atualizacao_dw"] == T0
    assert rows[K[2]]["tipo_contato"] == "PERSON" and rows[K[2]]["categoria_tamanho_job"] == "GRANDE"
    assert rows[K[2]]["duracao_processamento_minutos"] == D("0.00") and rows[K[2]]["processamento_sucesso"]
    assert K[1] not in rows


def test_repair_only_empty_status_and_missing_values(spark):
    base = spark.createDataFrame([_bronze_row(k, status="FAILED") for k in K[:4]], BRONZE)
    gold = _gold_from(base).withColumn(
        "status_processamento",
        F.when(F.col("id_enriquecimento") == K[0], F.lit("")).when(F.col("id_enriquecimento") == K[1], F.lit("FAILED"))
        .when(F.col("id_enriquecimento") == K[2], F.lit(None)).otherwise(F.col("status_processamento")),
    )
    orphan = _gold_from(spark.createDataFrame([_bronze_row(K[9])], BRONZE)).withColumn(
        "categoria_tamanho_job", F.lit(None).cast("string")
    )
    rows = _by_key(gold_repair(base, gold.unionByName(orphan), NOW, 0))
    assert rows[K[0]]["status_processamento"] == "FALHOU" and rows[K[0]]["data_atualizacao_dw"] == NOW
    assert rows[K[1]]["status_processamento"] == "FAILED" and rows[K[2]]["status_processamento"] is None
    assert rows[K[9]]["categoria_tamanho_job"] is None and rows[K[9]]["_action"] is None
    violations = {(r["kind"], r["id_enriquecimento"]) for r in key_violations(base, gold.unionByName(orphan)).collect()}
    assert violations == {("orphan_gold", K[9])}


def test_backfill_is_idempotent(spark):
    base = spark.createDataFrame([_bronze_row(k) for k in K[:3]], BRONZE)
    gold = _gold_from(base.where(F.col("id_enriquecimento") == K[0]))
    once = gold_backfill(base, gold, NOW).drop("_action")
    twice = gold_backfill(base, once, NOW).drop("_action")
    assert once.count() == 3 and twice.exceptAll(once).count() == 0 and once.exceptAll(twice).count() == 0


@pytest.mark.parametrize("max_rows", [0, 1000])
def test_touched_keys_merge_equals_full_merge(spark, max_rows):
    # Gold already reflects bronze except for the touched keys, as after an earlier cycle.
    base = spark.createDataFrame([_bronze_row(k) for k in K[:6]], BRONZE)
    gold = _gold_from(base)
    later = T0 + dt.timedelta(hours=1)
    bronze = spark.createDataFrame(
        [_bronze_row(K[0], "B", "COMPLETED", later), _bronze_row(K[1], "B", "FAILED", T0 - dt.timedelta(hours=1))]
        + [_bronze_row(k) for k in K[2:6]] + [_bronze_row(K[7], "new")],
        BRONZE,
    )
    touched = spark.createDataFrame([(K[0],), (K[1],), (K[7],), (K[7],)], "id_enriquecimento string")
    full = gold_upsert_event_time(bronze, gold, NOW)
    narrow = gold_upsert_event_time(bronze, gold, NOW, touched, max_rows)
    assert full.exceptAll(narrow).count() == 0 and narrow.exceptAll(full).count() == 0


def test_size_check_counts_nested_text(spark):
    from enrichlake.operators.merge import has_at_most

    # Made-up rows: a short key with a long text nested in a struct.
    df = spark.createDataFrame([("k", ("x" * 5000,))], "k string, s struct<t:string>")
    assert has_at_most(df, 10, max_bytes=100_000)
    assert not has_at_most(df, 10, max_bytes=1_000)
    assert not has_at_most(df.unionByName(df), 1)


def test_few_changes_are_broadcast_to_gold(spark):
    base = spark.createDataFrame([_bronze_row(k) for k in K[:6]], BRONZE)
    gold = _gold_from(base)
    bronze = base.unionByName(spark.createDataFrame([_bronze_row(K[7], "new")], BRONZE))
    for merge in (gold_upsert_event_time, gold_upsert_load_time):
        few, many = merge(bronze, gold, NOW), merge(bronze, gold, NOW, max_broadcast_rows=0)
        assert few.exceptAll(many).count() == 0 and many.exceptAll(few).count() == 0
        plans = [df._jdf.queryExecution().executedPlan().toString() for df in (few, many)]
        # Few changes meet gold in a broadcast join; only keys that occur in both are shuffled, to find the new ones.
        assert "FullOuter" not in plans[0] and "BroadcastHashJoin" in plans[0] and "FullOuter" in plans[1]


def test_repair_job_writes_its_reports(spark, tmp_path):
    from enrichlake.plans.cycles import repair_and_backfill_gold

    base = spark.createDataFrame([_bronze_row(k) for k in K[:3]], BRONZE)
    out = repair_and_backfill_gold(base, _gold_from(base).limit(1), NOW, str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/completeness").count() == 1
    assert spark.read.parquet(f"{tmp_path}/sample").count() == out.gold.count() == 3
