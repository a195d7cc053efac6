"""Summaries of micro-batches: replays add nothing, and compaction loses nothing."""

import datetime as dt
import tempfile
from pathlib import Path

from enrichlake.schemas import FEED_PAGES
from enrichlake.sources import feed
from enrichlake.streaming import monitors

T = dt.datetime(2025, 1, 1)


def _latest(spark, rows):
    return spark.createDataFrame([(k, (T + dt.timedelta(minutes=at), at, 0, status)) for k, at, status in rows], monitors.LATEST)


def test_latest_status_counts_survive_compaction_and_replay(spark, monkeypatch):
    monkeypatch.setattr(monitors, "COMPACT_EVERY", 2)
    out = tempfile.mkdtemp(prefix="monitors-")
    batches = [[("a", 1, "P"), ("a", 2, "C")], [("b", 9, None)], [("a", 0, "P"), ("c", 3, "P")], [("c", 4, "F")], [("b", 8, "P")]]
    for epoch, rows in enumerate(batches):
        for _ in range(2):  # each micro-batch is replayed once
            monitors.write_summary(_latest(spark, rows), epoch, f"{out}/latest", monitors.LATEST, monitors.latest_records)
    # The last micro-batch took in all before it, so its files alone hold every job.
    assert spark.read.parquet(f"{out}/latest/epoch=4").count() == 3
    assert {tuple(r) for r in monitors.status_counts(spark, out).collect()} == {("C", 1), (None, 1), ("F", 1)}


def test_no_summaries_give_no_rows(spark):
    assert monitors.status_counts(spark, tempfile.mkdtemp(prefix="monitors-") + "/none").count() == 0


def _page(batch_id):
    record = f'{{"id_enriquecimento": "job-{batch_id}"}}'  # made up for the test
    return batch_id, batch_id, "workflow", T + dt.timedelta(hours=batch_id), 1, 100, 200, None, [record], None


def _stream(spark, root, start, cycles):
    """Land and announce ``cycles``, then run the monitor over all that is new to it."""
    feed.land_pages(spark.createDataFrame([_page(b) for b in cycles], FEED_PAGES), f"{root}/landing")
    for _ in range(2):  # the second time no page is new
        feed.announce_landed(spark, f"{root}/landing")
    start(spark, f"{root}/landing", f"{root}/out", f"{root}/checkpoint", {"availableNow": True}).awaitTermination()


def test_feed_windows_catch_up_on_many_cycles_at_once(spark):
    root = tempfile.mkdtemp(prefix="monitors-")
    _stream(spark, root, monitors.start_feed_windows, range(4))
    assert sorted(p.name for p in Path(f"{root}/out/volumes").iterdir()) == ["epoch=0"]
    _stream(spark, root, monitors.start_feed_windows, range(4, 7))
    assert sorted(p.name for p in Path(f"{root}/out/volumes").iterdir()) == ["epoch=0", "epoch=1"]
    windows = monitors.feed_windows(spark, f"{root}/out").collect()
    assert len(windows) == 7 and {(r["pages_ok"], r["records"]) for r in windows} == {(1, 1)}


def test_status_counts_catch_up_on_many_cycles_at_once(spark):
    root = tempfile.mkdtemp(prefix="monitors-")
    _stream(spark, root, monitors.start_status_counts, range(4))
    assert sorted(p.name for p in Path(f"{root}/out/latest").iterdir()) == ["epoch=0"]
