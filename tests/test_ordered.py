"""Skew-safe ordered steps equal a brute-force computation on small hand-built data."""

import datetime as dt
import random

from pyspark.sql import functions as F

from enrichlake.operators.ordered import time_bucket, with_position, with_previous, with_session_start

T0 = dt.datetime(2026, 12, 1)


def _rows(n=400, seed=7):
    """Random rows made up for the test."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        # One hot group holds most rows; times repeat and cross bucket boundaries.
        group = "hot" if rng.random() < 0.6 else f"g{rng.randint(1, 5)}"
        ts = T0 + dt.timedelta(minutes=rng.choice([0, 5, 29, 30, 31, 45, 60, 61, 200, 201, 600]) + rng.randint(0, 3) * 17)
        rows.append((group, f"k{i:04d}", ts if rng.random() > 0.1 else None))
    return rows


def test_previous_and_sessions_match_brute_force(spark):
    rows = [r for r in _rows() if r[2] is not None]
    df = spark.createDataFrame(rows, "g string, k string, ts timestamp_ntz")
    prev = with_previous(df, ["g"], "ts", time_bucket(F.col("ts"), 3600), "p").collect()
    sess = with_session_start(df, ["g"], "ts", 30 * 60, 3600, "s").collect()
    by_group = {}
    for g, _, ts in rows:
        by_group.setdefault(g, []).append(ts)
    for g in by_group:
        by_group[g].sort()
    for r in prev:
        times = by_group[r["g"]]
        earlier = [t for t in times if t < r["ts"]]
        ties = times.count(r["ts"])
        assert r["p"] in ((earlier[-1] if earlier else None), r["ts"] if ties > 1 else None)
    for r in sess:
        times, start = by_group[r["g"]], None
        for i, t in enumerate(times):
            if i == 0 or (t - times[i - 1]) > dt.timedelta(minutes=30):
                start = t
            if t == r["ts"]:
                break
        assert r["s"] == start, (r, start)


def test_positions_match_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, k string, ts timestamp_ntz")
    order = [F.col("ts").asc_nulls_last(), F.col("k").asc()]
    got = {r["k"]: r["pos"] for r in with_position(df, ["g"], order, time_bucket(F.col("ts"), 3600), "pos").collect()}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (r[2] is None, r[2] or T0, r[1]))
        assert [got[r[1]] for r in members] == list(range(1, len(members) + 1))
