"""The stream's cycles: replays are skipped, late pages applied, few partitions written, and readers see whole cycles."""

import json
import tempfile
import threading
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from enrichlake.sources import feed
from enrichlake.sources.tables import read_layer

from .conftest import scale_folder


@pytest.fixture(scope="module")
def pages(spark):
    return read_layer(spark, scale_folder("sf0.01"), "feed_pages")


def cycle_ids(pages, n: int) -> list[int]:
    return [r[0] for r in pages.select("batch_id").distinct().orderBy("batch_id").limit(n).collect()]


def rows(df) -> set:
    return {tuple(r) for r in df.collect()}


def test_a_cycle_in_several_files_is_one_micro_batch(spark, pages):
    folder = tempfile.mkdtemp(prefix="landing-")
    first, second = cycle_ids(pages, 2)
    for part in range(3):
        feed.land_pages(pages.where((F.col("batch_id") == first) & (F.pmod("fetch_id", F.lit(3)) == part)), folder)
    feed.land_pages(pages.where(F.col("batch_id") == second), folder)
    feed.announce_cycle(spark, folder, first)
    feed.announce_cycle(spark, folder, first)  # announced already: names no page
    feed.announce_cycle(spark, folder, second)
    got = []
    query = feed.stream_cycles(spark, folder, f"{folder}-checkpoint", lambda df, epoch: got.append(
        sorted(r[0] for r in df.select("fetch_id").collect())), {"availableNow": True})
    query.awaitTermination()
    want = [sorted(r[0] for r in pages.where(F.col("batch_id") == b).select("fetch_id").collect()) for b in (first, second)]
    assert [g for g in got if g] == want
    assert feed.read_landed_pages(spark, folder).count() == len(want[0]) + len(want[1])


def job(i: int, status: str, minute: int) -> str:
    return json.dumps({
        "id_enriquecimento": f"00000000-0000-4000-8000-{i:012d}", "id_workspace": f"10000000-0000-4000-8000-{i % 12:012d}",
        "nome_workspace": f"w{i % 12}", "total_contatos": i, "tipo_contato": "PERSON", "status_processamento": status,
        "data_criacao": "2026-01-01T00:00:00.000Z", "data_atualizacao": f"2026-01-01T00:{minute:02d}:00.000Z"})
