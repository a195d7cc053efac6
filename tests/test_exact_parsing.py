"""Records and run details are read exactly as written; the odd texts are made up for the test."""

from pyspark.sql import functions as F

from enrichlake.operators.feed_audits import payload_field_drift
from enrichlake.operators.merge import has_at_most
from enrichlake.operators.records import extract_fields, resolve_aliases, with_reasons

KEY = "00000000-0000-0000-0000-000000000001"


def test_record_fields_keep_their_text(spark):
    texts = ['{"total_contatos": 10.0}', '{"tipo_contato": {"b": 1, "a": 2}}', '{"total_contatos": 1, "total_contatos": 2}',
             '{"total_contatos": 3} xyz', "[1]", "7", "null", '{"total_contatos": null}', "{}", '{"total_contatos": 1},{}', None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, record string")
    got = {r.i: r for r in extract_fields(rows).collect()}
    assert [got[i].total_contatos for i in range(len(texts))] == ["10.0", "0", "2", None, None, None, None, None, "0", None, None]
    assert got[1].tipo_contato == '{"b":1,"a":2}'
    assert {r.field: r.records for r in payload_field_drift(rows).collect()} == {"total_contatos": 3, "tipo_contato": 1}


def test_every_value_keeps_its_text(spark):
    values = {"1e1": "1e1", "10.00": "10.00", "-0.50": "-0.50", "123456789012345678901234.5": "123456789012345678901234.5", "true": "true",
              '"1e1"': "1e1", '"a \\" 5, true"': 'a " 5, true', '"\\\\"': "\\", '"\\u00e9 7"': "é 7", '{"z": 1.50, "a": [1e2 ,"x 3"], "z": false}':
              '{"z":1.50,"a":[1e2,"x 3"],"z":false}', '[ 1.0, {"b":-2}]': '[1.0,{"b":-2}]', '"' + "long 1 " * 20_000 + '"': "long 1 " * 20_000,
              "01": None, "1.": None, "tru": None, "-": None, ".5": None}
    texts = ['{"id_workspace": "7", "total_contatos" :%s, "observacao": 1.5}' % v for v in values]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, record string")
    for read in (extract_fields, resolve_aliases):
        assert [r.total_contatos for r in read(rows).orderBy("i").collect()] == list(values.values())


def test_aliases_stand_in_for_falsy_values_only(spark):
    falsy, truthy = ["0", "-0", "0.0", "0e7", "false", "null", '""'], ['"0"', '"false"', '" "', "[]", "{}", "1", "0.1", "true", '"null"']
    texts = ['{"total_contatos": %s, "total_contacts": 2.50}' % v for v in falsy + truthy]
    texts += ['{"total_contacts": 0}', '{"total_contatos": 0}', '{"id_workspace": 0, "id": "x"}', '{"status": "a", "status": "b"}', '{"id": {"b": 1.0, "a": 2}}']
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, record string")
    got = resolve_aliases(rows).orderBy("i").collect()
    counts = [r.total_contatos for r in got]
    assert counts[: len(falsy)] == ["2.50"] * len(falsy) and counts[len(falsy) : len(falsy + truthy)] == [v.strip('"') for v in truthy]
    last = got[len(falsy + truthy) :]
    assert [r.total_contatos for r in last] == ["0", None, None, None, None]
    assert (last[2].id_workspace, last[2].id_enriquecimento, last[3].status_processamento) == ("0", "x", "b")
    assert last[4].id_enriquecimento == '{"b":1.0,"a":2}'


def test_values_ending_in_a_newline_are_rejected(spark):
    good = {"id_enriquecimento": KEY, "id_workspace": "WS1", "total_contatos": "5", "data_criacao": "2026-12-01T10:00:00Z"}
    import json

    rows = [good, *[{**good, k: v + "\n"} for k, v in good.items() if k != "id_workspace"], {**good, "total_contatos": 10.5}]
    df = spark.createDataFrame([(i, json.dumps(r)) for i, r in enumerate(rows)], "i int, record string")
    reasons = {r.i: r.reasons for r in with_reasons(extract_fields(df)).collect()}
    assert [reasons[i] for i in range(5)] == [[], ["key_malformed"], ["count_invalid"], ["created_invalid"], ["count_invalid"]]


def test_size_check_moves_no_rows(spark):
    assert has_at_most(spark.range(10), 10) and not has_at_most(spark.range(11), 10)
    assert not has_at_most(spark.range(3).select(F.repeat(F.lit("x"), 100).alias("t")), 10, 200)
