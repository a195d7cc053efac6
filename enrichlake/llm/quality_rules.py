"""Quality rules whose cutoffs come from labelled documents with a bound on wrong rejections.

Each rule is a share between 0 and 1 of which more is worse. For every language, rule and cutoff of a
fixed grid the labelled good documents that the cutoff would reject are counted. A cutoff may be used
only where an exact binomial test shows, at error ``delta`` divided by the number of tests, that it
rejects at most ``max_rejected / number of rules`` of the good documents of that language; of those the
strictest is taken. So with probability ``1 - delta`` no language loses more than ``max_rejected`` of its
good documents. Where labels are too few to show that, the rule is off.

Everything runs as Spark expressions. Texts are read and counted in one scan, never exploded or shuffled; labels
and cutoffs then meet the counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.merge import has_at_most
from ..sources.tables import materialize
from .text import address, stored, without, written

BLANKS = r"[\x20\x09-\x0D]+"
WINDOW = 8
CUTOFFS = [0.01, 0.02, 0.03, 0.05, 0.08, 0.12, 0.2, 0.3, 0.4, 0.5, 0.6, 0.8]
RULES = {
    "symbol_share": lambda s: s["n_symbols"] / F.greatest(s["word_chars"], F.lit(1)),
    "mark_share": lambda s: s["n_marks"] / F.greatest(s["word_chars"], F.lit(1)),
    "capital_share": lambda s: s["n_capitals"] / F.greatest(s["word_chars"], F.lit(1)),
    "dup_line_share": lambda s: s["n_dup_lines"] / F.greatest(s["n_lines"], F.lit(1)),
    "repeat_share": lambda s: s["n_repeat_words"] / F.greatest(s["n_words"], F.lit(1)),
}


def let(value: Column, body) -> Column:
    """``body`` applied to ``value``, which is computed once however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def _neighbours(items: Column, gap: int, combine) -> Column:
    """``combine`` of every item and the one ``gap`` places later."""
    n = F.size(items) - gap
    return F.zip_with(F.slice(items, F.lit(1), n), F.slice(items, F.lit(1 + gap), n), combine)


def _covered(windows: Column) -> Column:
    """Words inside windows that occur twice or more; ``windows`` holds a hash for each position."""
    at = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.cast("long").alias("i"))))
    twice = let(at, lambda s: _neighbours(
        s, 1, lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<bigint>"))))
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("total"))
    return F.aggregate(
        F.sort_array(F.array_distinct(F.flatten(twice))), start,
        lambda acc, p: F.struct((p + WINDOW).alias("end"),
                                (acc["total"] + WINDOW - F.greatest(acc["end"] - p, F.lit(0))).alias("total")),
        lambda acc: acc["total"])


def repeat_words(words: Column) -> Column:
    """Number of words in 8-word windows found twice or more in the text, the first occurrence included.

    Windows are compared by 64-bit hashes, built by doubling: of 2, 4, then 8 words.
    """
    def pair(a, b):
        return F.xxhash64(a, b)

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = let(let(let(hashes, lambda h: _neighbours(h, 1, pair)), lambda h: _neighbours(h, 2, pair)),
                  lambda h: _neighbours(h, 4, pair))
    found = let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("long"))
                .otherwise(_covered(w)))
    return F.when(F.size(words) > WINDOW, found).otherwise(F.lit(0).cast("long"))


def text_stats(text: Column) -> Column:
    """Struct of counts over the whole text; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, BLANKS), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def left(pattern: str) -> Column:
        return F.length(F.regexp_replace(text, pattern, "")).cast("long")

    by_word = let(words, lambda w: F.struct(F.size(w).cast("long").alias("n"), repeat_words(w).alias("repeated")))
    by_line = let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n"),
                                            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("dup")))
    marks = left(r"[\p{L}\p{N}\p{M}\s]+")
    counts = F.struct(by_word.alias("w"), by_line.alias("x"), left(BLANKS).alias("chars"),
                      left(r"[^#*$%&|<>]+").alias("symbols"), marks.alias("marks"), left(r"\P{Lu}+").alias("capitals"))
    return let(counts, lambda c: F.struct(
        c["w"]["n"].alias("n_words"), c["chars"].alias("word_chars"), c["symbols"].alias("n_symbols"),
        c["x"]["dup"].alias("n_dup_lines"), c["w"]["repeated"].alias("n_repeat_words"), c["x"]["n"].alias("n_lines"),
        c["marks"].alias("n_marks"), c["capitals"].alias("n_capitals")))


def base_failed(stats: Column) -> Column:
    """Under 20 words, or over 30 % of the words in repeated windows."""
    return (stats["n_words"] < 20) | (100 * stats["n_repeat_words"] > 30 * stats["n_words"])


def at_most_tail(n: Column, k: Column, p: float) -> Column:
    """P(X <= k) for X binomial with ``n`` trials of probability ``p``, summed exactly in logarithms."""
    first = (n * F.log1p(F.lit(-p))).cast("double")
    start = F.struct(first.alias("term"), first.alias("sum"))

    def add(acc: Column, i: Column) -> Column:
        term = acc["term"] + F.log((n - i + 1) / i * (p / (1 - p)))
        high, low = F.greatest(acc["sum"], term), F.least(acc["sum"], term)
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("sum"))

    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k.cast("long"))).otherwise(F.array().cast("array<bigint>"))
    return F.exp(F.aggregate(steps, start, add, lambda acc: acc["sum"]))


def learn_cutoffs(counted: DataFrame, labels: DataFrame, max_rejected: float = 0.025, delta: float = 0.05) -> DataFrame:
    """One row per language with a cutoff for each rule (null: the rule is off there).

    ``counted`` has id, lang and stats; ``labels`` has doc_id and quality (1 is good). A document with
    several labels is good if any of them says so; a null label or key counts for nothing.
    """
    good = labels.where(F.col("quality") == 1).select(F.col("doc_id").alias("id"))
    stats = counted.join(good, "id", "left_semi").where(~base_failed(F.col("stats")))
    shares = F.array(*[F.struct(F.lit(name).alias("rule"), share(F.col("stats")).alias("share"))
                       for name, share in RULES.items()])
    limit = max_rejected / len(RULES)
    strata = materialize(
        stats.select("lang", F.explode(shares).alias("r")).groupBy("lang", "r.rule")
        .agg(F.count(F.lit(1)).alias("n"),
             F.array(*[F.struct(F.lit(c).alias("cutoff"), F.count_if(F.col("r.share") > c).alias("k"))
                       for c in CUTOFFS]).alias("tests")))
    tests = max(1, strata.count()) * len(CUTOFFS)
    tested = (
        strata.select("lang", "rule", "n", F.explode("tests").alias("t"))
        .where(F.col("t.k") <= F.col("n") * limit)
        .where(at_most_tail(F.col("n"), F.col("t.k"), limit) <= delta / tests))
    return tested.groupBy("lang").agg(*[
        F.min(F.when(F.col("rule") == name, F.col("t.cutoff"))).alias(name) for name in RULES])


def judge_quality(docs: DataFrame, labels: DataFrame, **risk) -> tuple[DataFrame, DataFrame]:
    """(``docs`` as a stored scan, one verdict per row of it): at (the row's address), id, stats, base_failed, kept.

    A document that fails the base rules is not kept. An empty or null text has zero counts and fails.
    """
    docs = stored(docs)
    counted = written(docs.select(address().alias("at"), F.col("doc_id").alias("id"), "lang",
                                  text_stats(F.col("text")).alias("stats")), "text-stats")
    cutoffs = materialize(learn_cutoffs(counted, labels, **risk))
    few = F.broadcast if has_at_most(cutoffs, 10_000) else (lambda df: df)
    limits = few(cutoffs.select(F.col("lang").alias("_lang"), F.struct(*RULES).alias("limits")))
    stats = F.col("stats")
    over = [F.coalesce(share(stats) > F.col(f"limits.{name}"), F.lit(False)) for name, share in RULES.items()]
    judged = counted.join(limits, F.col("lang").eqNullSafe(F.col("_lang")), "left")
    return docs, judged.select("at", "id", "stats", base_failed(stats).alias("base_failed"),
                               (~base_failed(stats) & ~F.array_contains(F.array(*over), True)).alias("kept"))


def keep_good(docs: DataFrame, labels: DataFrame, **risk) -> DataFrame:
    """Rows of ``docs`` that the rules keep, with its columns."""
    docs, verdicts = judge_quality(docs, labels, **risk)
    return without(docs, verdicts.where(~F.col("kept")))
