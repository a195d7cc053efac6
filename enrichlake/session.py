"""A Spark session configured the way the jobs expect.

Timestamps are wall-clock values without zone, so the session zone is pinned to UTC; ANSI mode
stays on (bad casts and overflows raise instead of turning into NULLs silently, which is why the
parsers use ``try_cast``); adaptive execution re-plans joins and coalesces shuffle partitions at
run time and splits skewed join partitions; streaming state is kept in RocksDB so millions of jobs'
latest states do not sit on the executors' heaps.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    # Per-job streaming state (latest record of every job) lives off-heap in RocksDB, not in memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "enrichlake", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Get or create a session with the recommended settings plus ``conf``.

    The shared folder for checkpoints and job output comes from the cluster's
    ``spark.checkpoint.dir``; pass it in ``conf`` only where the cluster does not set it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
