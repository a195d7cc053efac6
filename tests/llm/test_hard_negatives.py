"""Mined negatives against a plain search through all rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from enrichlake.llm import hard_negatives

SCHEMA = "vec_id bigint, label int, embedding array<double>, rank string, chosen int"


def made_up(n: int = 300) -> list:
    rng = np.random.default_rng(8)
    rows = [(i, int(rng.integers(4)), [float(c) for c in rng.integers(-3, 4, 12) / 4], "r", 0) for i in range(n)]  # many equal scores
    rows += [(700, 1, [c * 1e9 for c in rows[5][2]], None, 1), (10, 2, rows[3][2], None, 1), (20, rows[20][1], rows[20][2], "", 1)]
    odd = [(800, None, rows[0][2]), (810, 1, None), (820, 1, [None] * 12), (830, 1, [float("nan")] * 12), (840, 1, []), (None, 1, rows[0][2]), (850, 77, rows[0][2])]
    return rows + [(i, label, v, None, None) for i, label, v in odd]


def brute_force(rows: list) -> list:
    fine = [(i, k, [int(np.floor(c * 256)) for c in v]) for i, k, v, *_ in rows
            if None not in (i, k, v) and len(v) == 12 and None not in v and np.isfinite(v).all()]
    out = []
    for i, k, v in fine:
        if i % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, m) for j, m, w in fine)
        for p, j in [(-s, j) for s, j, m in scored if m == k and j != i][:5]:
            fit = [(-s, n) for s, n, m in scored if m != k and 30 * p <= -100 * s <= 90 * p][:10]
            out += [(i, j, r, n, p, s) for r, (s, n) in enumerate(fit, 1)]
    return sorted(out)


@pytest.mark.parametrize("portion", [7, hard_negatives.ANCHORS])
def test_equals_plain_search(spark, monkeypatch, portion):
    monkeypatch.setattr(hard_negatives, "ANCHORS", portion)
    rows = made_up()
    if portion == 7:
        rows = rows[:60] + rows[-9:]
    got = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == brute_force(rows)


def test_without_rows(spark):
    rows = spark.createDataFrame(made_up(30), SCHEMA)
    assert hard_negatives.mine(rows.limit(0), F.lit(True)).count() == 0
    assert hard_negatives.mine(rows, F.lit(None).cast("boolean")).count() == 0
