import math
import re

from pyspark.sql import functions as F

from enrichlake.llm import quality_rules as rules

from .conftest import prose

BLANKS = r"[\x20\x09-\x0D]"


def plain(text):
    """The counts by their definitions."""
    text = text or ""
    words = re.findall(rf"[^{BLANKS[1:]}+", text)
    seen = {}
    for i in range(len(words) - 7):
        seen.setdefault(tuple(words[i : i + 8]), []).append(i)
    repeated = {i + k for at in seen.values() if len(at) > 1 for i in at for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(rf"[^{BLANKS[1:]}", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_counts_equal_their_definitions(spark, odd_texts):
    texts = odd_texts + [" ".join([prose(7, 9)] * 3), "a " * 40, prose(8, 12) + " z " + prose(8, 12) + " " + prose(8, 11), prose(4, 8) + " " + prose(4, 8)]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", rules.text_stats(F.col("text")).alias("s"))
    for i, s in rows.collect():
        assert tuple(s)[:5] == plain(texts[i]), texts[i]


def test_binomial_tail(spark):
    cases = [(n, k, p) for n in (1, 7, 40, 3000) for k in (0, 1, 5) for p in (0.01, 0.3) if k <= n]
    for n, k, p in cases:
        want = sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))
        got = spark.range(1).select(rules.at_most_tail(F.lit(n), F.lit(k), p)).first()[0]
        assert math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-300)


def test_cutoffs_hold_their_risk_and_are_off_without_labels(spark):
    good = [(i, prose(i, 40), "en") for i in range(3000)]
    loud = [(5000 + i, prose(i, 40).upper(), "en") for i in range(20)]
    few = [(6000 + i, prose(i, 40).upper(), "fr") for i in range(20)]
    docs = spark.createDataFrame(good + loud + few + [(None, None, None), (1, prose(1, 40), "en")], "doc_id long, text string, lang string")
    docs = docs.withColumn("stats", F.lit("clash"))
    labels = spark.createDataFrame([(i, 1) for i in range(3000)] + [(5000, 0), (None, 1), (6000, 1), (1, None)], "doc_id long, quality int")
    _, judged = rules.judge_quality(docs, labels)
    kept = {r.id: r.kept for r in judged.collect()}
    good = rules.keep_good(docs, labels)
    assert judged.count() == docs.count() and good.columns == docs.columns and good.count() == 3021
    assert all(kept[i] for i in range(3000)), "clean documents stay"
    assert not any(kept[5000 + i] for i in range(20)), "a language with enough labels gets a cutoff"
    assert all(kept[6000 + i] for i in range(20)), "one with too few keeps its documents"
    assert kept[None] is False
    assert rules.keep_good(docs.limit(0), labels.limit(0)).count() == 0
