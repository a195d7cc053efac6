"""Derived gold columns on hand-built edge rows: bucket bounds, NULLs, negative spans, rounding ties."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from enrichlake.functions.derive import (
    duration_minutes,
    minutes_per_contact,
    reprocess_flag,
    size_category,
    success_flag,
    translate_contact_type,
    translate_status,
)
from enrichlake.operators.gold import bronze_to_gold
from enrichlake.schemas import BRONZE

CREATED = dt.datetime(2026, 1, 1, 10, 0, 0)

# Edge rows made up for the test: (name, count, type, status, seconds or None, T3, T4, T5, T6,
# canonical, null_preserving, half_open)
EDGE_ROWS = [
    ("e1", 99, "PERSON", "COMPLETED", 1800, D("30.00"), D("0.3030"), True, False, "PEQUENO", "PEQUENO", "PEQUENO"),
    ("e2", 100, "COMPANY", "FAILED", 90, D("1.50"), D("0.0150"), False, True, "MEDIO", "MEDIO", "MEDIO"),
    ("e3", 500, "PERSON", "PROCESSING", 3600, D("60.00"), D("0.1200"), False, False, "MEDIO", "MEDIO", "GRANDE"),
    ("e4", 501, "COMPANY", "CANCELED", 60.3, D("1.01"), D("0.0020"), False, True, "GRANDE", "GRANDE", "GRANDE"),
    ("e5", 1000, "PERSON", "PROCESSING", 21600, D("360.00"), D("0.3600"), False, False, "GRANDE", "GRANDE", "MUITO_GRANDE"),
    ("e6", 1001, "OTHER", "QUEUED", -60.3, D("-1.01"), D("-0.0010"), False, False, "MUITO_GRANDE", "MUITO_GRANDE", "MUITO_GRANDE"),
    ("e7", 0, "PERSON", "COMPLETED", 600, D("10.00"), D("0.0000"), True, False, "PEQUENO", "PEQUENO", "PEQUENO"),
    ("e8", None, None, None, 600, D("10.00"), D("0.0000"), None, None, "MUITO_GRANDE", None, "MUITO_GRANDE"),
    ("e9", 3, "COMPANY", "COMPLETED", 1, D("0.02"), D("0.0056"), True, False, "PEQUENO", "PEQUENO", "PEQUENO"),
    ("e10", 10, "PERSON", "PROCESSING", None, None, None, False, False, "PEQUENO", "PEQUENO", "PEQUENO"),
    ("e11", -5, "PERSON", "FAILED", None, None, D("0.0000"), False, True, "PEQUENO", "PEQUENO", "PEQUENO"),
]


@pytest.fixture(scope="module")
def edge_bronze(spark):
    rows = []
    for name, count, kind, status, seconds, *_ in EDGE_ROWS:
        updated = None if seconds is None else CREATED + dt.timedelta(seconds=seconds)
        rows.append((f"{name}", "WS000001", "Workspace", count, kind, status, CREATED, updated, None, False, CREATED, CREATED))
    return spark.createDataFrame(rows, BRONZE)


def test_edge_rows(edge_bronze):
    c, u, n, s = F.col("data_criacao"), F.col("data_atualizacao"), F.col("total_contatos"), F.col("status_processamento")
    got = edge_bronze.select(
        "id_enriquecimento",
        duration_minutes(c, u),
        minutes_per_contact(c, u, n),
        success_flag(s),
        reprocess_flag(s),
        size_category(n, "canonical"),
        size_category(n, "null_preserving"),
        size_category(n, "half_open"),
    ).collect()
    by_name = {r[0]: tuple(r[1:]) for r in got}
    for name, _, _, _, _, *expected in EDGE_ROWS:
        assert by_name[name] == tuple(expected), name


def test_labels_pass_unknown_values_through(spark):
    df = spark.createDataFrame(
        [("PERSON", "PROCESSING"), ("person", "completed"), (" COMPANY", "Completed "), (None, None), ("", "")],
        "t string, s string",
    )
    got = df.select(translate_contact_type(F.col("t")), translate_status(F.col("s"))).collect()
    assert [tuple(r) for r in got] == [
        ("PESSOA", "EM_PROCESSAMENTO"), ("person", "completed"), (" COMPANY", "Completed "), (None, None), ("", ""),
    ]


def test_mean_is_not_rounded_twice(spark):
    # A true mean of 0.00499975 rounds to 0.00; averaging at 6 places first would give 0.01.
    from enrichlake.functions.exact import exact_mean

    values = [D("0.01")] * 1999 + [D("0.00")] * 2001
    df = spark.createDataFrame([(v,) for v in values], "x decimal(10,2)")
    assert df.agg(exact_mean(F.col("x"))).collect()[0][0] == D("0.00")
