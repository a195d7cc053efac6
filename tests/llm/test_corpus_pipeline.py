"""All stages of the corpus pipeline over one small folder with odd rows."""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from enrichlake.llm.queries import word_tokenizer

from .conftest import prose

COLUMNS = "doc_id long, text string, source string, lang string, slice int"


def folder_of(spark, path, texts) -> str:
    rows = [(i, t, None if i % 9 == 0 else "hot" if i % 3 else f"s{i % 4}", None if i % 7 == 0 else "en", i) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(0, len(texts), 5)], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_stages_keep_one_of_each_text_and_pack_it_whole(spark, odd_texts, tmp_path):
    near = [prose(5, 200).replace(" ", "\n", k) + f" end{k}" for k in range(6)]
    texts = [*odd_texts, *[prose(500 + i, 60) for i in range(120)], *[prose(7, 80)] * 30, *near]
    folder = folder_of(spark, tmp_path, texts)
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for n, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns
        after.write.parquet(f"{tmp_path}/stage-{n}")
        docs = spark.read.schema(after.schema).parquet(f"{tmp_path}/stage-{n}")
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    good, exact, single, mixed = kept.values()
    assert good >= exact >= single >= mixed and len(mixed) > 40
    clean = set(range(len(odd_texts), len(odd_texts) + 120))
    assert clean <= single  # only the sampling of sources may drop a clean document
    copies = set(range(len(odd_texts) + 120, len(odd_texts) + 150))
    assert copies <= good and len(exact & copies) == 1
    assert len(single & set(range(len(texts) - 6, len(texts)))) == 1

    tokenizer, packed = Tokenizer.from_file(word_tokenizer()), {}
    for r in corpus_pipeline.run(spark, folder).orderBy("doc_id", "start").collect():
        packed.setdefault(r.doc_id, []).append(np.frombuffer(r.tokens, "<u4"))
    assert packed.keys() == mixed  # a second run selects the same documents
    for doc_id, pieces in packed.items():
        assert np.concatenate(pieces).tolist() == tokenizer.encode(texts[doc_id], add_special_tokens=False).ids + [1]


def test_no_documents(spark, tmp_path):
    folder = tmp_path / "none"
    spark.createDataFrame([], COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    assert corpus_pipeline.run(spark, str(folder)).count() == 0
