"""Renamed and purged workspaces, the search box and the daily peak of running jobs, on small made-up rows and by their laws."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from enrichlake.functions.parsing import parse_object
from enrichlake.operators import workspaces
from enrichlake.operators.concurrency import peak_running_jobs
from enrichlake.operators.records import resolve_field_aliases
from enrichlake.plans import cycles
from enrichlake.schemas import BRONZE, FEED_PAGES, GOLD
from enrichlake.sources.tables import read_layer

from .conftest import scale_folder

SCALES = ["sf0.01", "odd"]


def table(spark, schema, rows):
    """Rows given as dicts; columns left out are NULL."""
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


def same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def day(n, hour=0, minute=0, second=0):
    return dt.datetime(2026, 5, n, hour, minute, second)


def test_peaks_on_made_up_jobs(spark):
    spans = [
        (day(1, 10), day(1, 11)), (day(1, 11), day(1, 12)),  # one ends as the other starts
        (day(1, 23), day(4, 1)), (day(1, 23, 0, 5), day(3)),  # both run on; one ends at midnight
        (day(2, 5), day(2, 6)), (day(3, 8), day(3, 9)), (day(5, 0), day(5, 1)),
        (day(1), day(1)), (day(2), day(1)), (None, day(1)), (day(1), None),  # none of these counts
    ]
    gold = table(spark, GOLD, [{"id_enriquecimento": str(i), "id_workspace": "w", "data_criacao": s, "data_atualizacao": e}
                               for i, (s, e) in enumerate(spans)])
    got = [tuple(r) for r in peak_running_jobs(gold).orderBy("dia").collect()]
    assert got == [
        (dt.date(2026, 5, 1), 4, 2, day(1, 23, 0, 5)), (dt.date(2026, 5, 2), 1, 3, day(2, 5)),
        (dt.date(2026, 5, 3), 1, 2, day(3, 8)), (dt.date(2026, 5, 5), 1, 1, day(5)),
    ]
    late = table(spark, GOLD, [{"id_enriquecimento": str(i), "id_workspace": "w", "data_criacao": s, "data_atualizacao": e}
                               for i, (s, e) in enumerate([(day(1), day(2, 3)), (day(1), day(2, 3)), (day(2, 4), day(2, 5))])])
    assert [tuple(r)[1:] for r in peak_running_jobs(late).orderBy("dia").collect()] == [(2, 2, day(1)), (1, 2, day(2))]
    assert peak_running_jobs(gold.limit(0)).count() == 0


def test_current_names_by_time_then_layer_then_key(spark):
    def rows(*values):
        return [dict(zip(("id_enriquecimento", "id_workspace", "nome_workspace", "data_atualizacao"), v)) for v in values]

    bronze = table(spark, BRONZE, rows(("a", "1", "old", day(1)), ("b", "1", None, day(9)), ("c", "2", "bronze", day(3)), ("d", "2", "later key", day(3)),
                                       ("e", "3", "", day(3)), ("f", "4", "timeless", None)))
    gold = table(spark, GOLD, rows(("a", "1", "new", day(2)), ("c", "2", "gold", day(3)), ("e", "3", None, day(3)), ("f", "4", "", day(3))))
    new = workspaces.apply_workspace_renames(bronze, gold)
    assert [[r["nome_workspace"] for r in t.orderBy("id_enriquecimento").collect()] for t in new] == [
        ["new", "new", "bronze", "bronze", "", "timeless"], ["new", "bronze", None, "timeless"]]


@pytest.mark.parametrize("scale", SCALES)
def test_purged_workspace_stays_away(spark, scale):
    pages, bronze, gold = (read_layer(spark, scale_folder(scale), n) for n in ("feed_pages", "bronze_jobs", "gold_jobs"))
    gone = workspaces.largest_workspace(bronze)
    cleaned, new_bronze, new_gold = workspaces.purge_workspace(pages, bronze, gold, gone)
    cleaned, landed = cleaned.cache(), {r["fetch_id"]: r["data"] for r in pages.select("fetch_id", "data").collect()}

    # The same decision for every element in plain Python, over the fields as the library reads them.
    every = pages.withColumn("http_status", F.lit(200))
    fields = {(r["fetch_id"], r["pos"]): r for r in resolve_field_aliases(every).collect()}
    objects = {(r[0], r[1]) for r in every.select("fetch_id", F.posexplode("data")).where(parse_object(F.col("col"), "id string").isNotNull()).collect()}
    keys = {r[0] for r in bronze.where(F.col("id_workspace") == gone).select("id_enriquecimento").collect()}

    def belongs(at, text):
        r = fields[at]
        return r["id_workspace"] == gone or (r["id_enriquecimento"] or "").lower() in keys or (text is not None and at not in objects and gone in text)

    rows = cleaned.collect()
    assert len(rows) == len(landed) and sum(r["removed"] for r in rows) > 0
    for r in rows:
        data = landed[r["fetch_id"]]
        kept = None if data is None else [t for i, t in enumerate(data) if not belongs((r["fetch_id"], i), t)]
        assert r["data"] == kept and r["removed"] == (len(data) - len(kept) if data else 0)

    pages2 = cleaned.drop("removed")
    assert same(pages2.drop("data", "meta"), pages.drop("data", "meta")) and pages2.columns == FEED_PAGES.fieldNames()
    assert new_bronze.count() == bronze.count() - len(keys)
    left = new_gold.where((F.col("id_workspace") == gone) | F.col("id_enriquecimento").isin(*keys))
    assert left.count() == 0 and new_gold.count() == gold.where((F.col("id_workspace") != gone) & ~F.col("id_enriquecimento").isin(*keys)).count()
    rebuilt = cycles.rebuild_from_landing(pages2, tempfile.mkdtemp(prefix="purged-"))
    assert rebuilt.bronze.where(F.col("id_workspace") == gone).count() == rebuilt.gold.where(F.col("id_workspace") == gone).count() == 0
    again = workspaces.purge_workspace(pages2, new_bronze, new_gold, gone)[0]
    assert again.agg(F.sum("removed")).first()[0] == 0


def test_purge_keeps_nulls_repeats_and_text_of_other_jobs(spark):
    # Made-up page elements: two jobs of the workspace, one of them under the English key name, and broken texts.
    data = ['{"id_workspace": "W1", "x": 1}', None, '{"id": "AB", "note": "of W1"}', '{"id":"cd","note":"W1"}', '{"id":"cd","note":"W1"}', "[W1", "[W2"]
    pages = table(spark, FEED_PAGES, [{"fetch_id": 1, "batch_id": 1, "fetcher": "f", "fetched_at": day(1), "request_page": 1, "request_limit": 9,
                                       "http_status": 500, "data": d} for d in [data]]
                  + [{"fetch_id": i, "batch_id": 1, "fetcher": "f", "fetched_at": day(1), "request_page": 1, "request_limit": 9, "http_status": 200, "data": d}
                     for i, d in ((2, None), (3, []), (4, ["W1"]))])
    bronze = table(spark, BRONZE, [{"id_enriquecimento": "ab", "id_workspace": "W1"}])
    cleaned = workspaces.purge_workspace(pages, bronze, table(spark, GOLD, []), "W1")[0]
    got = {r["fetch_id"]: (r["data"], r["removed"]) for r in cleaned.collect()}
    assert got == {1: ([None, data[3], data[4], "[W2"], 3), 2: (None, 0), 3: ([], 0), 4: ([], 1)}
