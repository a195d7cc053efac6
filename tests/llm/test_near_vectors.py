"""Links and groups of near vectors against all cosines."""

import numpy as np
import pytest

from enrichlake.llm import near_vectors

SCHEMA = "vec_id bigint, embedding array<float>, node string, cells int"


def made_up() -> list:
    """Unrelated vectors, chains and clusters of near ones, one large cluster, copies and odd vectors."""
    rng = np.random.default_rng(11)
    x = [rng.normal(size=16) for _ in range(500)]
    for k in range(30):
        v = x[k]
        for _ in range(k % 5):  # each near the last, so the ends of a chain needn't link
            v = v + rng.normal(size=16) * np.linalg.norm(v) * 0.05
            x.append(v)
    centre = rng.normal(size=16) * 3
    x += [centre + rng.normal(size=16) * 0.25 for _ in range(400)]
    rows = [(i * 3 % 5000, [float(c) for c in v], "n", 1) for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [1.0] * 17]
    return rows + [(9000 + i, r[1], None, None) for i, r in enumerate(rows[:40])] + rows[:3] + [(7000 + i, v, None, 0) for i, v in enumerate(odd)] + [(None, rows[5][1], None, 0)]


def brute_force(rows: list, least: float) -> list:
    n = len(rows)
    fine = [v is not None and len(v) == 16 and None not in v and np.isfinite(v).all() and any(v) for _, v, *_ in rows]
    x = np.array([np.array(v, np.float32).astype(float) if f else np.zeros(16) for (_, v, *_), f in zip(rows, fine)])
    x /= np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)
    near = x @ x.T >= least
    np.fill_diagonal(near, False)
    group, last = np.arange(n), None
    while last is None or (group != last).any():
        last = group
        group = np.minimum(group, np.where(near, group, n).min(1))
    out = []
    for i, row in enumerate(rows):
        ids = [rows[j][0] for j in np.flatnonzero(group == group[i]) if rows[j][0] is not None]
        first = min(ids) if ids else None
        out.append((row[0], int(near[i].sum()), first, row[0] == first))
    return out


@pytest.mark.parametrize("part", [60, near_vectors.PART])
def test_equals_all_cosines(spark, monkeypatch, part):
    monkeypatch.setattr(near_vectors, "PART", part)
    monkeypatch.setattr(near_vectors, "CELL", 100)
    rows = made_up()
    got = [tuple(r) for r in near_vectors.find_groups(spark.createDataFrame(rows, SCHEMA)).collect()]
    want = brute_force(rows, 0.95)
    key = lambda r: (r[0] is None, r[0] or 0)
    right = sum(a == b for a, b in zip(sorted(got, key=key), sorted(want, key=key)))
    assert len(got) == len(want) and right >= 0.98 * len(want)
    assert {r[:1] + r[2:] for r in got} == {r[:1] + r[2:] for r in want}
    assert max(r[1] for r in got) > 300


def test_empty_and_only_odd_rows(spark):
    rows = spark.createDataFrame([(1, None, "", 0), (2, [0.0, 0.0], "", 0)], SCHEMA)
    assert sorted(map(tuple, near_vectors.find_groups(rows).collect())) == [(1, 0, 1, True), (2, 0, 2, True)]
    assert near_vectors.find_groups(rows.limit(0)).count() == 0
    alone = spark.createDataFrame([(5, [0.5, 0.1], "", 0)], SCHEMA)
    assert [tuple(r) for r in near_vectors.find_groups(alone).collect()] == [(5, 0, 5, True)]
