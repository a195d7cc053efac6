import os

import numpy as np
from tokenizers import Tokenizer

from enrichlake.llm import packing, queries


def test_pieces_round_trip(spark, odd_texts):
    texts = odd_texts + odd_texts[8:10]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, tokens string")
    tokenizer = Tokenizer.from_file(queries.word_tokenizer())
    rows = packing.pack(docs, queries.word_tokenizer(), longest=256).collect()
    for i, text in enumerate(texts):
        mine = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.concatenate([np.frombuffer(r.tokens, "<u4") for r in mine]).tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert [r.start for r in mine] == np.cumsum([0] + [r.length for r in mine])[:-1].tolist()
        assert all(r.length & (r.length - 1) == 0 and r.length <= 256 and r.doc_tokens == len(ids) for r in mine)
    assert len({r.sequence_id for r in rows}) == len(rows)
    assert packing.pack(docs.limit(0), queries.word_tokenizer()).count() == 0


def test_word_cache_starts_again_when_full(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(packing, "CACHED_WORDS", 3)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        words = packing.WordTokens(f.read())
    for text in ("a b c", "c d", "e f g h i", "a i"):
        ids, offsets = words.encode(pa.array([text, ""]), 1)
        assert ids.tolist() == words.tokenizer.encode(text).ids + [1, 1] and offsets.tolist() == [0, len(ids) - 1, len(ids)]
