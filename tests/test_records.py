"""Feed records: extraction, alias fallback, validation reasons and unnesting on hand-built pages."""

import datetime as dt

import pytest

from enrichlake.operators.records import (
    extract_records,
    quarantine_rejects,
    resolve_field_aliases,
    validate_records,
)
from enrichlake.schemas import FEED_PAGES
from enrichlake.sources.feed import unnest_feed_pages

KEY = "2f1c1d7e-0c5b-4c3e-9a61-3b1f5a2d9e10"
T0 = dt.datetime(2026, 12, 1, 0, 5)


def _page(fetch_id, records, status=200):
    meta = (1, 100, len(records or []), 1, False, False) if status == 200 else None
    return (fetch_id, 1, "workflow", T0 + dt.timedelta(seconds=fetch_id), 1, 100, status, meta, records, None)


def _record(**fields):
    import json

    base = {"id_enriquecimento": KEY, "id_workspace": "WS000001"}
    base.update(fields)
    return json.dumps({k: v for k, v in base.items() if v is not ...}, ensure_ascii=False)


# Made-up feed records for the test, one per row of the expected table below.
RECORDS = [
    _record(nome_workspace="A"),  # 0: no count
    _record(total_contatos=None),  # 1: explicit null
    _record(total_contatos=0),  # 2: zero
    _record(total_contatos=0, total_contacts=7),  # 3: zero with alias
    _record(total_contacts=0),  # 4: alias only
    _record(nome_workspace="", workspace_name="A"),  # 5: empty name with alias
    _record(origem="api", tags=["x"]),  # 6: extra fields
    _record(data_criacao="2026-01-01T10:00:00-03:00", data_atualizacao="2026-01-01 10:00:00.5Z"),  # 7
    _record(id_enriquecimento=...),  # 8: missing key
    _record(id_enriquecimento="not-a-uuid", id_workspace=...),  # 9: malformed key, no workspace
    _record(status_processamento="S" * 51),  # 10: long status
    _record(total_contatos=3000000000),  # 11: count beyond 32 bits
    _record(data_criacao="2026-02-30T10:00:00Z"),  # 12: impossible date
    "null",  # 13
    '{"id_enriquecimento": "' + KEY + '", "id_work',  # 14: truncated
    _record(id_enriquecimento=KEY.upper(), total_contatos="42"),  # 15: upper-case key, count as text
]


@pytest.fixture(scope="module")
def pages(spark):
    rows = [_page(1, RECORDS), _page(2, None), _page(3, []), _page(4, None, status=429)]
    return spark.createDataFrame(rows, FEED_PAGES)


def test_unnest_keeps_every_element(pages):
    rows = unnest_feed_pages(pages).collect()
    assert len(rows) == len(RECORDS)
    assert [r["pos"] for r in rows] == list(range(len(RECORDS)))


def test_extract_and_aliases(pages):
    ext = {r["pos"]: r for r in extract_records(pages).collect()}
    ali = {r["pos"]: r for r in resolve_field_aliases(pages).collect()}
    count = "total_contatos"
    assert (ext[0][count], ali[0][count]) == ("0", None)
    assert (ext[1][count], ali[1][count]) == (None, None)
    assert (ext[2][count], ali[2][count]) == ("0", None)
    assert (ext[3][count], ali[3][count]) == ("0", "7")
    assert (ext[4][count], ali[4][count]) == ("0", "0")
    assert (ext[5]["nome_workspace"], ali[5]["nome_workspace"]) == ("", "A")
    assert '"origem"' in ext[6]["payload_original"] and "origem" not in ext[6].asDict()
    assert ext[13]["id_enriquecimento"] is None and ext[14]["id_workspace"] is None


def test_validation_reasons(pages):
    rejects = {r["pos"]: r["reasons"] for r in quarantine_rejects(pages).collect()}
    assert rejects == {
        8: ["key_missing"],
        9: ["key_malformed", "workspace_missing"],
        10: ["status_too_long"],
        11: ["count_invalid"],
        12: ["created_invalid"],
        13: ["key_missing", "workspace_missing"],
        14: ["key_missing", "workspace_missing"],
    }
    valid = {r["pos"]: r for r in validate_records(pages).collect()}
    assert set(valid) | set(rejects) == set(range(len(RECORDS)))
    assert valid[7]["data_criacao"] == dt.datetime(2026, 1, 1, 10, 0, 0)
    assert valid[7]["data_atualizacao"] == dt.datetime(2026, 1, 1, 10, 0, 0, 500000)
    assert valid[15]["id_enriquecimento"] == KEY and valid[15]["total_contatos"] == 42
    assert valid[0]["total_contatos"] == 0 and valid[1]["total_contatos"] is None
