"""Reports without expected-result SQL: checked against each other, brute force, or their stated bounds."""

import json
from collections import Counter, defaultdict
from decimal import Decimal, ROUND_HALF_UP

import pytest

from enrichlake.plans import queries as Q
from enrichlake.sources.tables import read_layer

from .conftest import scale_folder

SCALES = ["sf0.01", "odd"]


def _pct(part, whole):
    return (Decimal(100 * part) / Decimal(whole)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


@pytest.mark.parametrize("scale", SCALES)
def test_payload_field_drift(spark, scale):
    rows = Q.unnest_feed_pages(spark, scale_folder(scale)).collect()
    counts, objects = Counter(), 0
    for r in rows:
        try:
            doc = json.loads(r["record"]) if r["record"] is not None else None
        except ValueError:
            continue
        if isinstance(doc, dict):
            objects += 1
            counts.update(set(doc))
    got = {r["field"]: (r["records"], r["share"]) for r in Q.payload_field_drift(spark, scale_folder(scale)).collect()}
    assert got == {k: (n, _pct(n, objects)) for k, n in counts.items()}


@pytest.mark.parametrize("scale", SCALES)
def test_reject_reasons_add_up(spark, scale):
    folder = scale_folder(scale)
    rejects = Q.quarantine_rejects(spark, folder).collect()
    per = Counter((r["batch_id"], reason) for r in rejects for reason in r["reasons"])
    got = {(r["batch_id"], r["reason"]): r["rejected"] for r in Q.reject_reason_summary(spark, folder).collect()}
    assert got == dict(per)
    valid = Q.validate_records(spark, folder).count()
    assert valid + len(rejects) == Q.unnest_feed_pages(spark, folder).count()


@pytest.mark.parametrize("scale", SCALES)
def test_workspace_renames(spark, scale):
    folder = scale_folder(scale)
    seen = defaultdict(lambda: [set(), set()])
    for name in ("bronze_jobs", "gold_jobs"):
        for r in read_layer(spark, folder, name).select("id_workspace", "nome_workspace", "id_enriquecimento").collect():
            seen[r[0]][1].add(r[2].lower())
            if r[1] is not None:
                seen[r[0]][0].add(r[1])
    for r in Q.validate_records(spark, folder).select("id_workspace", "nome_workspace", "id_enriquecimento").collect():
        seen[r[0]][1].add(r[2].lower())
        if r[1] is not None:
            seen[r[0]][0].add(r[1])
    want = {ws: (sorted(names), len(names), len(keys)) for ws, (names, keys) in seen.items() if len(names) >= 2}
    got = {r["id_workspace"]: (list(r["names"]), r["n_names"], r["jobs"]) for r in Q.workspace_renames(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_ingest_lag_quantiles_within_bounds(spark, scale):
    import datetime as dt

    folder = scale_folder(scale)
    valid = Q.validate_records(spark, folder)
    pages = read_layer(spark, folder, "feed_pages").select("fetch_id", "fetched_at")
    lags = defaultdict(list)
    for r in valid.join(pages, "fetch_id").where("data_atualizacao IS NOT NULL").collect():
        lags[r["fetched_at"].date()].append((r["fetched_at"] - r["data_atualizacao"]) / dt.timedelta(minutes=1))
    for r in Q.ingest_lag_quantiles(spark, folder).collect():
        values = sorted(lags[r["dia"]])
        n = len(values)
        assert r["records"] == n
        for q, name in [(0.5, "p50"), (0.95, "p95"), (0.99, "p99")]:
            lo = sum(1 for v in values if v < r[name] - 1e-9)
            hi = sum(1 for v in values if v <= r[name] + 1e-9)
            assert lo <= q * n + 0.01 * n + 1 and hi >= q * n - 0.01 * n - 1, (name, r)


def test_absent_table_reads_as_empty(spark):
    import tempfile

    from enrichlake.schemas import GOLD
    from enrichlake.sources.tables import read_table

    df = read_table(spark, tempfile.mkdtemp(prefix="absent-") + "/gold", GOLD)
    assert df.count() == 0 and df.schema == GOLD
