"""Feed-derived queries against a plain-Python reading of the same landed records."""

import datetime as dt
import json
import re
from collections import defaultdict

import pytest

from enrichlake.operators import audits, feed_audits, records
from enrichlake.sources.tables import read_layer

from .conftest import scale_folder

UUID = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$")
TS = re.compile(r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?$")
FIELDS = ["id_enriquecimento", "id_workspace", "nome_workspace", "total_contatos", "tipo_contato",
          "status_processamento", "data_criacao", "data_atualizacao"]


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, ensure_ascii=False, separators=(",", ":"))


def _ts(s):
    m = TS.match(s)
    if not m or m.group(1) == "0000":
        return None
    frac = (m.group(7) or ".")[1:].ljust(6, "0")
    try:
        return dt.datetime(*[int(m.group(i)) for i in range(1, 7)], int(frac))
    except ValueError:
        return None


def python_check(record):
    """(fields, reasons) of one record text, read with the standard library."""
    try:
        doc = json.loads(record) if record is not None else None
    except ValueError:
        doc = None
    if not isinstance(doc, dict):
        f = dict.fromkeys(FIELDS)
    else:
        f = {k: _text(doc.get(k)) for k in FIELDS}
        if "total_contatos" not in doc:
            f["total_contatos"] = "0"
    reasons = []
    key, ws = f["id_enriquecimento"], f["id_workspace"]
    if key is None:
        reasons.append("key_missing")
    elif not UUID.match(key.lower()):
        reasons.append("key_malformed")
    if ws is None:
        reasons.append("workspace_missing")
    elif len(ws) > 255:
        reasons.append("workspace_too_long")
    for name, limit, reason in [("nome_workspace", 500, "name_too_long"), ("tipo_contato", 50, "type_too_long"),
                                ("status_processamento", 50, "status_too_long")]:
        if f[name] is not None and len(f[name]) > limit:
            reasons.append(reason)
    c = f["total_contatos"]
    if c is not None and not (re.match(r"^[+-]?[0-9]+$", c) and -2**31 <= int(c) < 2**31):
        reasons.append("count_invalid")
    for name, reason in [("data_criacao", "created_invalid"), ("data_atualizacao", "updated_invalid")]:
        if f[name] is not None and _ts(f[name]) is None:
            reasons.append(reason)
    return f, reasons


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def feed(request, spark):
    pages = read_layer(spark, scale_folder(request.param), "feed_pages")
    raw = [(r["fetch_id"], r["batch_id"], r["fetched_at"], r["pos"], r["record"])
           for r in records.unnest_feed_pages(pages).collect()]
    valid = []
    for fetch_id, batch_id, fetched_at, pos, rec in raw:
        f, reasons = python_check(rec)
        if not reasons:
            valid.append({**f, "id_enriquecimento": f["id_enriquecimento"].lower(),
                          "data_atualizacao": _ts(f["data_atualizacao"]) if f["data_atualizacao"] else None,
                          "fetch_id": fetch_id, "pos": pos, "fetched_at": fetched_at, "batch_id": batch_id, "record": rec})
    valid.sort(key=lambda v: (v["fetched_at"], v["fetch_id"], v["pos"]))
    checked = records.parse_feed(pages).checkpoint()
    return {"pages": pages, "raw": raw, "valid": valid, "checked": checked, "spark": spark, "folder": request.param}


def test_validation_matches_python(feed):
    want = {}
    for fetch_id, _, _, pos, rec in feed["raw"]:
        want[(fetch_id, pos)] = python_check(rec)[1]
    got = {(r["fetch_id"], r["pos"]): list(r["reasons"]) for r in feed["checked"].select("fetch_id", "pos", "reasons").collect()}
    assert got == want


def test_latest_state_and_duplicates(feed):
    per_key = defaultdict(list)
    for v in feed["valid"]:
        per_key[v["id_enriquecimento"]].append(v)
    valid_df = records.typed_valid(feed["checked"])
    latest = {r["id_enriquecimento"]: r for r in feed_audits.latest_feed_state(valid_df).collect()}
    assert set(latest) == set(per_key)
    for key, recs in per_key.items():
        assert latest[key]["status_processamento"] == recs[-1]["status_processamento"]
        assert latest[key]["deliveries"] == len(recs) and latest[key]["first_fetched_at"] == recs[0]["fetched_at"]
    bronze = read_layer(feed["spark"], scale_folder(feed["folder"]), "bronze_jobs")
    dups = {r["id_enriquecimento"]: r for r in feed_audits.duplicate_feed_records(valid_df, bronze).collect()}
    assert set(dups) == {k for k, recs in per_key.items() if len(recs) > 1}
    for key, row in dups.items():
        recs = per_key[key]
        assert row["distinct_texts"] == len({r["record"] for r in recs})
        assert row["distinct_states"] == len({(r["status_processamento"], r["data_atualizacao"]) for r in recs})


def test_history_and_transitions(feed):
    bronze = read_layer(feed["spark"], scale_folder(feed["folder"]), "bronze_jobs")
    b_state = {r["id_enriquecimento"]: (r["status_processamento"], r["data_atualizacao"])
               for r in bronze.select("id_enriquecimento", "status_processamento", "data_atualizacao").collect()}
    states = defaultdict(list)
    for key, st in b_state.items():
        states[key].append(st)
    for v in feed["valid"]:
        st = (v["status_processamento"], v["data_atualizacao"])
        if st not in states[v["id_enriquecimento"]]:
            states[v["id_enriquecimento"]].append(st)
    want = {}
    pairs = defaultdict(lambda: [0, set()])
    for key, sts in states.items():
        ordered = sorted(enumerate(sts), key=lambda x: (x[1][1] is None, x[1][1] or dt.datetime.min, x[0]))
        for i, (_, st) in enumerate(ordered, start=1):
            want[(key, i)] = st
        for (_, a), (_, b) in zip(ordered, ordered[1:]):
            pairs[(a[0], b[0])][0] += 1
            pairs[(a[0], b[0])][1].add(key)
    history = audits.job_status_history(bronze, records.typed_valid(feed["checked"]))
    got = {(r["id_enriquecimento"], r["version"]): (r["status_processamento"], r["valid_from"]) for r in history.collect()}
    assert got == want
    trans = {(r["from_status"], r["to_status"]): (r["transitions"], r["jobs"]) for r in audits.status_transitions(history).collect()}
    assert trans == {k: (n, len(keys)) for k, (n, keys) in pairs.items()}


def test_sessions(feed):
    valid_df = records.typed_valid(feed["checked"])
    got = {(r["id_workspace"], r["session_start"]): (r["session_end"], r["records"], r["jobs"])
           for r in feed_audits.workspace_activity_sessions(valid_df).collect()}
    by_ws = defaultdict(list)
    for v in feed["valid"]:
        if v["data_atualizacao"] is not None:
            by_ws[v["id_workspace"]].append((v["data_atualizacao"], v["id_enriquecimento"]))
    want = {}
    for ws, items in by_ws.items():
        items.sort()
        session = [items[0]]
        for prev, cur in zip(items, items[1:]):
            if cur[0] - prev[0] > dt.timedelta(minutes=30):
                want[(ws, session[0][0])] = (session[-1][0], len(session), len({k for _, k in session}))
                session = []
            session.append(cur)
        want[(ws, session[0][0])] = (session[-1][0], len(session), len({k for _, k in session}))
    assert got == want


def _typed(v):
    return {
        "total_contatos": None if v["total_contatos"] is None else int(v["total_contatos"]),
        "data_criacao": _ts(v["data_criacao"]) if v["data_criacao"] else None,
    }


ALIASES = {"id_enriquecimento": "id", "nome_workspace": "workspace_name", "total_contatos": "total_contacts",
           "tipo_contato": "contact_type", "status_processamento": "status", "data_criacao": "created_at",
           "data_atualizacao": "updated_at"}


def _js_falsy(doc, name):
    if name not in doc:
        return True
    v = doc[name]
    return v is None or v is False or v == "" or (isinstance(v, (int, float)) and not isinstance(v, bool) and v == 0)


def test_alias_fallback_matches_python(feed):
    got = {(r["fetch_id"], r["pos"]): tuple(r[f] for f in FIELDS)
           for r in records.resolve_field_aliases(feed["pages"]).collect()}
    for fetch_id, _, _, pos, rec in feed["raw"]:
        try:
            doc = json.loads(rec) if rec is not None else None
        except ValueError:
            doc = None
        if not isinstance(doc, dict):
            want = (None,) * len(FIELDS)
        else:
            values = []
            for f in FIELDS:
                if f in ALIASES and _js_falsy(doc, f):
                    values.append(_text(doc.get(ALIASES[f])))
                else:
                    values.append(_text(doc.get(f)))
            want = tuple(values)
        assert got[(fetch_id, pos)] == want, rec
