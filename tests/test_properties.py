"""Properties of the merges on generated inputs, and independence from the partition count."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from enrichlake.operators.gold import bronze_to_gold, gold_backfill, gold_upsert_event_time, gold_upsert_load_time
from enrichlake.schemas import BRONZE

from .conftest import scale_folder

T0 = dt.datetime(2026, 12, 1)
NOW = dt.datetime(2026, 12, 8)
KEYS = [f"00000000-0000-0000-0000-{i:012d}" for i in range(6)]
BATCH = (
    "fetch_id bigint, pos int, fetched_at timestamp_ntz, id_enriquecimento string, id_workspace string, "
    "nome_workspace string, total_contatos int, tipo_contato string, status_processamento string, "
    "data_criacao timestamp_ntz, data_atualizacao timestamp_ntz, payload_original string"
)

minutes = st.one_of(st.none(), st.integers(0, 600))
statuses = st.sampled_from(["PROCESSING", "COMPLETED", "FAILED", "CANCELED", "completed", "", None])
names = st.sampled_from(["A", "B", "", None])


def _ts(m):
    return None if m is None else T0 + dt.timedelta(minutes=m)


bronze_rows = st.lists(st.tuples(st.sampled_from(KEYS), names, statuses, minutes), max_size=5,
                       unique_by=lambda r: r[0])
batch_rows = st.lists(st.tuples(st.sampled_from(KEYS), names, statuses, minutes, st.integers(0, 3)), max_size=8)


def _bronze(spark, rows):
    data = [(k, "WS1", n, 10, "PERSON", s, T0, _ts(m), None, False, T0, T0) for k, n, s, m in rows]
    return spark.createDataFrame(data, BRONZE)


def _batch(spark, rows):
    data = [(f, i, T0 + dt.timedelta(seconds=f), k, "WS1", n, 10, "PERSON", s, T0, _ts(m), "{}")
            for i, (k, n, s, m, f) in enumerate(rows)]
    return spark.createDataFrame(data, BATCH)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(bronze_rows, bronze_rows)
def test_gold_merges_repeat_cleanly(spark, gold_rows, bronze_rows_):
    gold = bronze_to_gold(_bronze(spark, gold_rows), T0)
    bronze = _bronze(spark, bronze_rows_)
    for merge in (gold_upsert_event_time, gold_upsert_load_time, gold_backfill):
        once = merge(bronze, gold, NOW).drop("_action")
        assert _same(merge(bronze, once, NOW).drop("_action"), once)
        keys = [r[0] for r in once.select("id_enriquecimento").collect()]
        assert len(keys) == len(set(keys))


@pytest.mark.parametrize("name", [ "retry_queue", "job_status_history",
                                  "workspace_activity_sessions", "latest_feed_state"])
def test_results_do_not_depend_on_partitioning(spark, name):
    from enrichlake.plans import queries as Q

    results = []
    for parts in ("1", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        try:
            results.append(getattr(Q, name)(spark, scale_folder("sf0.01")).repartition(int(parts)))
            results[-1] = spark.createDataFrame(results[-1].collect(), results[-1].schema)
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert _same(*results)
