"""The corpus operators with production parameters, bound to a folder of source tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from . import (
    exact_dedup, grading, language, mixing, near_duplicates, near_vectors, packing, quality_rules, repeated_strings, url_rules, web_archive,
    whitening,
)

URL_RULES = [
    ("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"), ("block", "com", "/de/"),
]


def read(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name)).select(*columns)


def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the allow and block rules for every page's address."""
    judged = url_rules.judge_urls(read(spark, folder, "pages", "page_id", "url"), URL_RULES)
    return judged.select("page_id", "judged.*")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    _, rows = exact_dedup.find_duplicates(read(spark, folder, "documents", "doc_id", "text"))
    return rows.select(F.col("id").alias("doc_id"), "keep_id", F.col("copies").alias("group_size"), "kept",
                       F.col("digest").alias("text_sha256"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word and line counts of every document, and whether the quality rules keep it."""
    _, judged = quality_rules.judge_quality(read(spark, folder, "documents", "doc_id", "text", "lang"),
                                            read(spark, folder, "labels", "doc_id", "quality"))
    return judged.select(F.col("id").alias("doc_id"), *[f"stats.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")], "base_failed", "kept")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to packaged web archives and read back."""
    packages = web_archive.write_archives(read(spark, folder, "pages", "page_id", "url", "html"))
    return web_archive.read_archives(packages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut into sequences whose lengths are powers of two."""
    pieces = packing.pack(read(spark, folder, "documents", "doc_id", "text"), word_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document by a model that learned from three quarters of them, split by a checksum of the id."""
    docs = read(spark, folder, "documents", "doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = language.fit(docs.where(~held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling probability and draw of every document, for evener sources, languages and topics."""
    _, drawn = mixing.mix_sources(read(spark, folder, "documents", "doc_id", "text", "source", "lang"))
    return drawn.select(F.col("id").alias("doc_id"), "source", "lang", "topic", "tokens", "probability", "sampled")


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document: 0 toxic, 1 poor, 2 good; selected if it is more likely good than not."""
    docs = read(spark, folder, "documents", "doc_id", "text")
    rating = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    ratings = read(spark, folder, "labels", "doc_id", "quality", "toxic").select("doc_id", rating.alias("grade"))
    rated = grading.with_ratings(docs, ratings)
    return grading.grade(docs, grading.fit(rated, grades=3), wanted=2)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the smallest id it is linked to by near-duplicate texts."""
    _, rows = near_duplicates.find_groups(read(spark, folder, "documents", "doc_id", "text"))
    return rows.select(F.col("id").alias("doc_id"), F.col("n_shingles").cast("long"), F.col("first_id").alias("component_id"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without strings of 400 bytes that occur elsewhere; ``text`` marks a character cut in two."""
    rows = repeated_strings.remove_repeats(read(spark, folder, "documents", "doc_id", "text"))
    lost = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return rows.select("doc_id", "n_bytes", lost.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"), F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the four components with most variance, with how much they explain and how white the result is.

    ``deviation`` is the squared distance from the mean, times the squared number of vectors; null if 64 bits can't hold it.
    """
    rows = whitening.in_steps(read(spark, folder, "embeddings", "vec_id", "embedding"), "embedding")
    model, points = whitening.fit(rows, "embedding")
    error = whitening.identity_error(points, model, 4)
    sums = F.array(*[F.lit(s).cast("long") for s in model.sums]).cast("array<bigint>")
    gaps = F.zip_with("embedding", sums, lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(model.count).cast("long")), s))
    deviation = F.aggregate(gaps, F.lit(0).cast("long"), lambda total, g: F.try_add(total, F.try_multiply(g, g)))
    shares = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances[:4]]).cast("array<double>")
    return (whitening.whiten(rows.withColumn("deviation", deviation), "embedding", model, 4)
            .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation", "whitened",
                    F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error")))


def near_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with the number of others whose cosine is 0.95 or more, and the smallest id that such links lead to."""
    groups = near_vectors.find_groups(read(spark, folder, "embeddings", "vec_id", "embedding"), least=0.95)
    return groups.select(F.col("id").alias("vec_id"), "n_links", F.col("first_id").alias("component_id"), "kept")
