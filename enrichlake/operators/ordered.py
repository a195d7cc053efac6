"""Order-dependent steps (previous value, position, session) that stay balanced under skew.

A window partitioned only by workspace would put a workspace holding a third of the rows into one
task. These helpers partition the window by (group, time bucket) instead, and carry what crosses a
bucket boundary (the previous bucket's last value, the count of earlier rows, the latest session
start) from a per-bucket aggregate, which has one row per group and bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import materialize


def time_bucket(ts: Column, seconds: int) -> Column:
    """Bucket number of a timestamp in buckets of ``seconds`` (NULL stays NULL)."""
    return F.floor(F.unix_micros(ts.cast("timestamp")) / F.lit(seconds * 1_000_000)).cast("long")


def with_previous(df: DataFrame, groups: list[str], order_col: str, bucket: Column, out: str = "_prev") -> DataFrame:
    """Add ``out``: the previous ``order_col`` value within the group in ascending order.

    ``bucket`` must be non-decreasing in ``order_col``. Rows with a NULL ``order_col`` are not
    expected (filter them first).
    """
    b = df.withColumn("_bucket", bucket)
    local = Window.partitionBy(*groups, "_bucket").orderBy(order_col)
    b = b.withColumn("_local_prev", F.lag(order_col).over(local))
    ends = b.groupBy(*groups, "_bucket").agg(F.max(order_col).alias("_bucket_last"))
    across = Window.partitionBy(*groups).orderBy("_bucket")
    ends = ends.withColumn("_carry", F.lag("_bucket_last").over(across)).drop("_bucket_last")
    joined = b.join(ends, [*groups, "_bucket"], "left")
    return joined.withColumn(out, F.coalesce("_local_prev", "_carry")).drop("_bucket", "_local_prev", "_carry")


LAST_BUCKET = 2**63 - 1


def with_position(df: DataFrame, groups: list[str], order: list[Column], bucket: Column, out: str = "_pos") -> DataFrame:
    """Add ``out``: the 1-based position of each row within its group under ``order``.

    ``bucket`` must be non-decreasing under ``order``; a NULL bucket sorts last. Positions are
    1..n without gaps.
    """
    b = df.withColumn("_bucket", F.coalesce(bucket, F.lit(LAST_BUCKET)))
    local = Window.partitionBy(*groups, "_bucket").orderBy(*order)
    b = b.withColumn("_local_pos", F.row_number().over(local))
    sizes = b.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    joined = b.join(sizes, [*groups, "_bucket"], "left")
    return joined.withColumn(out, (F.col("_local_pos") + F.col("_offset")).cast("int")).drop(
        "_bucket", "_local_pos", "_offset"
    )


def with_total_position(df: DataFrame, order: list[Column], out: str) -> DataFrame:
    """Add ``out``: the 1-based position of each row of the whole table under ``order``, which must be total.

    Range partitions follow the order and are balanced by sampling the full sort key, so rows that tie on
    its first column spread over many tasks.
    """
    ranged = materialize(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    return with_position(ranged, [], order, F.col("_range"), out).withColumn(out, F.col(out).cast("bigint")).drop("_range")


def with_session_start(df: DataFrame, groups: list[str], ts: str, gap_seconds: int, bucket_seconds: int,
                       out: str = "session_start") -> DataFrame:
    """Add ``out``: the first time of the session of each row.

    Within a group, sorted times form one session while consecutive times are at most
    ``gap_seconds`` apart. Rows with a NULL ``ts`` are not expected.

    One pass: inside each (group, bucket) the gaps to the previous row mark session starts; a small
    per-bucket table tells whether each bucket's first row starts a session (its gap to the previous
    bucket's last time) and carries the latest start of earlier buckets.
    """
    gap = F.lit(gap_seconds * 1_000_000)
    b = df.withColumn("_bucket", time_bucket(F.col(ts), bucket_seconds))
    local = Window.partitionBy(*groups, "_bucket").orderBy(ts)
    b = b.withColumn("_lprev", F.lag(ts).over(local))
    b = b.withColumn(
        "_lstart", F.when(F.timestamp_diff("MICROSECOND", F.col("_lprev"), F.col(ts)) > gap, F.col(ts))
    )
    per = b.groupBy(*groups, "_bucket").agg(
        F.min(ts).alias("_first"), F.max(ts).alias("_last"), F.max("_lstart").alias("_last_lstart")
    )
    across = Window.partitionBy(*groups).orderBy("_bucket")
    per = per.withColumn("_prev_last", F.lag("_last").over(across))
    per = per.withColumn(
        "_first_starts",
        F.col("_prev_last").isNull() | (F.timestamp_diff("MICROSECOND", F.col("_prev_last"), F.col("_first")) > gap),
    )
    per = per.withColumn("_bucket_start", F.greatest("_last_lstart", F.when(F.col("_first_starts"), F.col("_first"))))
    per = per.withColumn(
        "_carry", F.max("_bucket_start").over(across.rowsBetween(Window.unboundedPreceding, -1))
    ).select(*groups, "_bucket", "_first_starts", "_carry")
    joined = b.join(per, [*groups, "_bucket"], "left")
    start = F.coalesce(F.col("_lstart"), F.when(F.col("_lprev").isNull() & F.col("_first_starts"), F.col(ts)))
    upto = local.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    joined = joined.withColumn("_start", start).withColumn("_running", F.max("_start").over(upto))
    return joined.withColumn(out, F.coalesce("_running", "_carry")).drop(
        "_bucket", "_lprev", "_lstart", "_first_starts", "_carry", "_start", "_running"
    )
