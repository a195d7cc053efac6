"""Daily KPI history, gold's change feed, recovered records, lossless CSV and rankings, each by the laws that it keeps."""

import tempfile

import pytest

from enrichlake.operators import records
from enrichlake.operators.history import kpi_history
from enrichlake.plans import cycles, queries as Q
from enrichlake.schemas import GOLD, GOLD_COLUMNS
from enrichlake.sources import export
from enrichlake.sources.tables import read_layer

from .conftest import  scale_folder

SCALES = ["sf0.01", "odd"]


def rows(df) -> list:
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("scale", SCALES)
def test_change_feed_turns_old_gold_into_new(spark, scale):
    folder = scale_folder(scale)
    before, feed = read_layer(spark, folder, "gold_jobs"), Q.gold_change_feed(spark, folder)
    after = Q.canonical_cycle(spark, folder)
    replaced = before.join(feed, "id_enriquecimento", "left_anti").select(*GOLD_COLUMNS).unionByName(feed.select(*GOLD_COLUMNS))
    assert rows(replaced) == rows(after)
    old = {r["id_enriquecimento"]: r for r in before.collect()}
    for r in feed.collect():
        was = old.get(r["id_enriquecimento"])
        assert r["operacao"] == ("update" if was else "insert") and r["status_anterior"] == (was and was["status_processamento"])
        assert r["colunas_alteradas"] == ([c for c in GOLD_COLUMNS[:-1] if r[c] != was[c]] if was else [])
        assert not was or "data_atualizacao" in r["colunas_alteradas"]


@pytest.mark.parametrize("scale", SCALES)
def test_recovered_records_equal_a_plain_reading(spark, scale):
    from enrichlake.plans.recovery import recover_rejected_records

    folder, out = scale_folder(scale), tempfile.mkdtemp(prefix="recovery-")
    pages, bronze = read_layer(spark, folder, "feed_pages"), read_layer(spark, folder, "bronze_jobs")
    first = cycles.ingest_feed_to_bronze(pages, bronze, Q.NOW, f"{out}/first")
    result = recover_rejected_records(first.extras["checked"], first.bronze, Q.NOW, out)
    held = {r["id_enriquecimento"]: r.asDict() for r in first.bronze.collect()}
    rejects = {(r["fetch_id"], r["pos"]) for r in records.rejected(first.extras["checked"]).collect()}
    passed = [r for r in records.typed_valid(records.parse_feed(pages, aliases=True)).collect() if (r["fetch_id"], r["pos"]) in rejects]
    best = {}
    order = lambda r: (r["data_atualizacao"] is not None, r["data_atualizacao"], r["fetched_at"], r["fetch_id"], r["pos"])
    for r in passed:
        key = r["id_enriquecimento"]
        best[key] = max(best.get(key, r), r, key=order)
    want = {at: (None, "rejected") for at in rejects}
    for r in passed:
        key, old = r["id_enriquecimento"], held.get(r["id_enriquecimento"])
        newer = old and None not in (r["data_atualizacao"], old["data_atualizacao"]) and r["data_atualizacao"] > old["data_atualizacao"]
        outcome = "superseded" if best[key] is not r or (old and not newer) else "updated" if old else "inserted"
        want[r["fetch_id"], r["pos"]] = key, outcome
    got = {(r["fetch_id"], r["pos"]): (r["id_enriquecimento"], r["outcome"]) for r in result.outcomes.collect()}
    assert got == want and len({o for _, o in want.values()}) >= 2
    assert spark.read.parquet(f"{out}/quarantine").count() == sum(o == "rejected" for _, o in want.values())
    new = {r["id_enriquecimento"]: r for r in result.bronze.collect()}
    applied = {k: o for k, o in want.values() if o in ("inserted", "updated")}
    assert len(new) == len(held) + sum(o == "inserted" for o in applied.values())
    for key, r in new.items():
        if key in applied:
            assert r["status_processamento"] == best[key]["status_processamento"] and r["data_atualizacao"] == best[key]["data_atualizacao"]
        else:
            assert r.asDict() == held[key]


def test_csv_keeps_every_value(spark):
    # Made-up names that CSV files tend to lose or change.
    names = [None, "", " ", '""', '"', 'a"b', "a,b", "a\\", '\\"', "\\n", "a\nb", "a\r\nb", "\r", "a\r", "\n", "NULL", "null", "\\N", "  x  ", "\tx\t", "é✓", "#x", "'", "a;b"]
    template = read_layer(spark, scale_folder("sf0.01"), "gold_jobs").limit(1).collect()[0].asDict()
    made = [tuple({**template, "id_enriquecimento": str(i), "nome_workspace": n, "id_workspace": names[-i], "status_processamento": n}.values()) for i, n in enumerate(names)]
    made.append((str(len(names)), *[None] * 13))
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    gold = spark.createDataFrame(made, GOLD)
    export.write_csv(gold.coalesce(1), path, rows_per_file=7)
    assert rows(export.read_csv(spark, path, GOLD)) == rows(gold)

    import csv
    import glob

    files = glob.glob(f"{path}/*.csv")
    read = [r for f in files for r in csv.reader(open(f, newline="", encoding="utf-8"))]
    assert len(files) == 4 and read.count(GOLD_COLUMNS) == 4 and {r[2] for r in read} == {n or "" for n in names} | {"nome_workspace"}
