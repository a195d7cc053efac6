import random
from collections import Counter

from enrichlake.llm import repeated_strings

from .conftest import prose


def plain(texts, length):
    """What stays of each text, by counting every string."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        out.append((len(d), bytes(c for c, g in zip(d, gone) if not g), sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))))
    return out


def test_equals_counting_every_string(spark, odd_texts, monkeypatch):
    rng = random.Random(1)
    passage = prose(50, 60)
    texts = [t if t is None else t[:9000] for t in odd_texts]
    for i in range(40):
        a, b = sorted(rng.randrange(len(passage)) for _ in range(2))
        texts.append(prose(100 + i, rng.randrange(1, 30)) + passage[a:b] + prose(200 + i, rng.randrange(1, 30)))
    texts += ["ab" * 40, "abc" * 22 + "x", "é" * 33, passage + passage, "q" * 40, "r" * 41]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, slice int").repartition(3)
    for length, piece, rounds in ((40, 1 << 20, 1), (40, 1 << 20, 2), (64, 500, 4)):
        monkeypatch.setattr(repeated_strings, "PIECE", piece)
        got = {r.doc_id: (r.n_bytes, bytes(r.kept), len(r.removed)) for r in repeated_strings.remove_repeats(docs, length, rounds).collect()}
        assert [got[i] for i in range(len(texts))] == plain(texts, length)
    assert repeated_strings.remove_repeats(docs.limit(0)).count() == 0


def test_remaining_text_of_every_document(spark, tmp_path):
    from enrichlake.llm.queries import repeated_passages

    passage = "é" + prose(9, 90)
    texts = [prose(1, 20) + passage, passage + "é tail", "x" + passage[:150], None, "", passage[:-1] + "ü"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: (r.n_bytes, r.text, r.n_spans) for r in repeated_passages(spark, str(tmp_path)).collect()}
    assert [got[i] for i in range(len(texts))] == [(n, kept.decode(errors="replace"), spans) for n, kept, spans in plain(texts, 400)]
