import hashlib
import re

from pyspark.sql import functions as F

from enrichlake.llm import exact_dedup

from .conftest import prose


def rows_of(texts):
    return [(i % 15 if i % 7 else None, t, "x") for i, t in enumerate(texts * 2)]


def check(spark, rows, digest):
    docs = spark.createDataFrame(rows, "doc_id long, text string, at string")
    _, verdicts = exact_dedup.find_duplicates(docs, digest)
    got = verdicts.collect()
    groups = {}
    for i, t, _ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i is None, i or 0))
    want = sorted(((i, min(g)[2] if not min(g)[1] else None, len(g)) for g in groups.values() for _, no, i in g for i in [None if no else i]), key=str)
    assert sorted(((r.id, r.keep_id, r.copies) for r in got), key=str) == want
    assert sum(r.kept for r in got) == len(groups)
    return got


def test_groups_equal_texts(spark, odd_texts):
    rows = rows_of(odd_texts)
    got = check(spark, rows, exact_dedup.sha256)
    assert hashlib.sha256("".join(prose(1, 30).split()).encode()).hexdigest() in {r.digest for r in got}
    docs = spark.createDataFrame(rows, "doc_id long, text string, at string")
    kept = exact_dedup.deduplicate(docs)
    assert kept.columns == docs.columns and kept.count() == sum(r.kept for r in got)


def test_texts_that_only_share_a_digest_are_told_apart(spark, odd_texts):
    check(spark, rows_of(odd_texts), lambda text: F.substring(F.sha2(text, 256), 1, 1))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert exact_dedup.deduplicate(docs).count() == 0


def test_state_continues_over_new_files(spark, tmp_path):
    prints = spark.createDataFrame([("d", 5, 3), ("e", 6, 3)], "digest string, id long, chars long").withColumn("at", F.struct(F.lit("f").alias("file"), F.col("id").alias("row")))
    prints.write.parquet(f"{tmp_path}/prints")
    exact_dedup.update_state(spark, f"{tmp_path}/prints", f"{tmp_path}/state")
    prints.limit(1).withColumn("id", F.lit(2).cast("long")).write.mode("append").parquet(f"{tmp_path}/prints")
    state = {r.digest: (r.copies, r.best.id) for r in exact_dedup.update_state(spark, f"{tmp_path}/prints", f"{tmp_path}/state").collect()}
    assert sorted(state.values()) in ([(1, 6), (2, 2)], [(1, 5), (2, 2)])
