"""The paged feed reader fetches every page in parallel; checked against a file-backed feed."""

import json
import os
import tempfile

import pytest

from enrichlake.operators.records import validate_records
from enrichlake.sources import feed
from enrichlake.sources.feed import read_paged_source


def _write_feed(folder, pages, per_page):
    # Made-up job records for the test feed.
    records = [
        {"id_enriquecimento": f"00000000-0000-0000-0000-{i:012d}", "id_workspace": "WS000001",
         "total_contatos": i, "status_processamento": "COMPLETED", "data_criacao": "2026-12-01T10:00:00.000Z",
         "data_atualizacao": "2026-12-01T10:05:00.000Z"}
        for i in range(pages * per_page - 3)
    ]
    for page in range(1, pages + 1):
        chunk = records[(page - 1) * per_page: page * per_page]
        meta = {"page": page, "limit": per_page, "total_items": len(records), "total_pages": pages,
                "has_next": page < pages, "has_previous": page > 1}
        with open(os.path.join(folder, f"page-{page}.json"), "w") as fh:
            json.dump({"meta": meta, "data": chunk}, fh)
    return records


def test_reads_every_page(spark):
    folder = tempfile.mkdtemp(prefix="feed-")
    records = _write_feed(folder, pages=7, per_page=5)
    pages = read_paged_source(spark, f"file://{folder}/page-{{page}}.json", "token", limit=5)
    rows = pages.collect()
    assert sorted(r["request_page"] for r in rows) == list(range(1, 8))
    assert all(r["http_status"] == 200 for r in rows)
    assert validate_records(pages).count() == len(records)
    first = read_paged_source(spark, f"file://{folder}/page-{{page}}.json", "token", limit=5, max_pages=1)
    assert first.count() == 1


@pytest.mark.parametrize("missing", [1, 2])
def test_a_feed_with_a_missing_page_fails(spark, missing):
    folder = tempfile.mkdtemp(prefix="feed-")
    _write_feed(folder, pages=3, per_page=4)
    os.remove(os.path.join(folder, f"page-{missing}.json"))
    landing = os.path.join(folder, "landing")
    with pytest.raises(Exception, match=f"page {missing} of the feed has no answer"):
        feed.land_feed(spark, f"file://{folder}/page-{{page}}.json", "t", landing, 4)
    assert feed.read_landed_pages(spark, landing).count() == 0


def test_throttled_page_waits_as_told_then_fails(monkeypatch):
    waits = []
    monkeypatch.setattr(feed.time, "sleep", waits.append)
    answers = iter([(429, '{"retry_after": 7}'), (429, "busy"), (200, "{}")])
    ask = lambda get: feed.fetch_page("http://feed", "t", 3, 10, 1, 2, 5, get)
    assert ask(lambda *a: next(answers)) == "{}" and waits == [7, 5]
    with pytest.raises(RuntimeError, match="page 3 .* status 429"):
        ask(lambda *a: (429, '{"retry_after": 1}'))


def test_records_keep_their_text():
    body = '{"meta": {"data": [1]}, "data": [ {"b": 1.0,  "a": "\\u00e9"} , null,{} ] , "x": "]"}'
    assert feed.record_texts(body) == ['{"b": 1.0,  "a": "\\u00e9"}', "null", "{}"]
    assert feed.record_texts('{"data":[]}') == [] and feed.record_texts('{"data": null}') is feed.record_texts("{}") is None


def test_a_large_feed_is_read_in_a_bounded_number_of_tasks(monkeypatch):
    monkeypatch.setattr(feed.PagedFeedReader, "_page", lambda self, page: '{"meta": {"total_pages": 350001}}')
    ranges = feed.PagedFeedReader({"url": "none"}).partitions()
    assert len(ranges) <= 1000
    assert [r.first for r in ranges] == [1] + [r.last + 1 for r in ranges[:-1]] and ranges[-1].last == 350001
