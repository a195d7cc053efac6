"""Exact deduplication with keyed streaming state.

Texts are equal when they are identical without the six ASCII blanks. A stream over the documents'
fingerprints keeps one state entry per digest, on disk and without expiry: how many texts had it, and the
best document so far with its identifier and the address of its content. Later increments of a corpus can
continue from the same checkpoint. Texts whose digest was seen before are then compared byte by byte, so
two texts that only share a digest are told apart.

All steps are DataFrame operations: fingerprints carry no text, and texts are only moved for hits.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import new_output_folder
from .text import address, stored, without, written

BLANK = r"[\x20\x09-\x0D]+"
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",  # else each partition claims megabytes up front
    # The state is read from its checkpoint, so no store need stay open, with its native memory, beside later stages.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


def without_blanks(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), BLANK, "")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def preference() -> Column:
    """Orders equal texts: most code points first, then the smallest id (null last), then the address."""
    return F.struct((-F.col("chars")).alias("chars"), F.col("id").isNull().alias("no_id"), "id", "at")


def update_state(spark: SparkSession, fingerprints: str, checkpoint: str) -> DataFrame:
    """Stream every new file under ``fingerprints`` through the state kept in ``checkpoint``.

    Returns the whole state: digest, copies, best.
    """
    before = {k: spark.conf.get(k, None) for k in STATE_CONF}
    for k, v in STATE_CONF.items():
        spark.conf.set(k, v)
    try:
        rows = spark.readStream.schema(spark.read.parquet(fingerprints).schema).parquet(fingerprints)
        state = rows.groupBy("digest").agg(F.count(F.lit(1)).alias("copies"), F.min(preference()).alias("best"))
        (state.writeStream.format("noop").outputMode("update").option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start().awaitTermination())
        stored_state = spark.read.format("statestore").load(checkpoint)
        copies, best = stored_state.schema["value"].dataType.names
        return stored_state.select(F.col("key.digest").alias("digest"), F.col(f"value.{copies}").alias("copies"),
                                   F.col(f"value.{best}").alias("best"))
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def find_duplicates(docs: DataFrame, digest: Callable[[Column], Column] = sha256, id_col: str = "doc_id",
                    text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """(``docs`` as a stored scan, one verdict per row of it).

    Verdicts have at (the row's address), id, digest, keep_id, copies and kept. A null text counts as
    empty. Of rows equal in text, length and id exactly one is kept; an empty table gives no verdicts.
    """
    spark = docs.sparkSession
    docs = stored(docs)
    folder = new_output_folder(spark, "exact-dedup")
    text = F.col(text_col)
    (docs.select(digest(without_blanks(text)).alias("digest"), F.col(id_col).alias("id"),
                 F.coalesce(F.char_length(text), F.lit(0)).cast("long").alias("chars"), address().alias("at"))
     .write.parquet(f"{folder}/fingerprints"))
    prints = spark.read.parquet(f"{folder}/fingerprints")
    state = written(update_state(spark, f"{folder}/fingerprints", f"{folder}/state"), "exact-dedup-state")
    groups = prints.join(state, "digest")

    # Hits: compare the texts themselves. Smallest and largest text of a digest differ if any two do.
    hits = groups.where("copies > 1").select("at", "digest")
    texts = (docs.select(address().alias("at"), without_blanks(text).alias("bytes"))
             .join(hits.hint("shuffle_hash"), "at").select("at", "digest", "bytes"))
    mixed = written(texts.groupBy("digest").agg(F.min("bytes").alias("low"), F.max("bytes").alias("high"))
                    .where("low <> high").select("digest"), "exact-dedup-mixed")
    same = groups
    if not mixed.isEmpty():
        again = texts.join(mixed, "digest", "left_semi").join(prints.drop("digest"), "at")
        split = again.groupBy("digest", "bytes").agg(F.count(F.lit(1)).alias("copies"),
                                                     F.min(preference()).alias("best"))
        told_apart = again.join(split, ["digest", "bytes"]).select(groups.columns)
        same = groups.join(mixed, "digest", "left_anti").unionByName(told_apart)
    return docs, same.select("at", "id", "digest", F.col("best.id").alias("keep_id"), "copies",
                             (F.col("at") == F.col("best.at")).alias("kept"))


def deduplicate(docs: DataFrame) -> DataFrame:
    """One row of each group of equal texts, with the columns of ``docs``."""
    docs, verdicts = find_duplicates(docs)
    return without(docs, verdicts.where(~F.col("kept")))
