"""How many jobs ran at the same time.

A start adds one running job and an end takes one away, so the number running is a running sum over time. Starts and ends
are summed per moment first; the running sum is then taken within each minute, over the minutes of a day and over the days,
each step on the totals of the one before. So no task holds more than the distinct moments of one minute, the minutes of one
day, or one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def peak_running_jobs(gold: DataFrame) -> DataFrame:
    """Per date on which a job starts: the jobs that start, the most jobs running at once, and when that was first reached.

    A job runs from its creation up to, not including, its last update. Jobs without either time, or that end no later than
    they start, don't count. Jobs of earlier dates that still run count from midnight.
    """
    start, end = F.col("data_criacao"), F.col("data_atualizacao")
    steps = F.inline(F.array(
        F.struct(start.alias("at"), F.lit(1).alias("step"), F.lit(1).alias("started")),
        F.struct(end.alias("at"), F.lit(-1).alias("step"), F.lit(0).alias("started"))))
    moments = gold.where(end > start).select(steps).groupBy("at").agg(F.sum("step").alias("step"), F.sum("started").alias("started"))

    # ``peak`` is the smallest (minus running jobs, time): the most jobs, and the first moment that has them.
    def peak(level, at):
        return F.struct((-level).alias("minus"), at.alias("at"))

    in_minute = Window.partitionBy("dia", "minute").orderBy("at")
    minutes = (moments.withColumns({"dia": F.to_date("at"), "minute": F.hour("at") * 60 + F.minute("at")})
               .withColumn("level", F.sum("step").over(in_minute)).groupBy("dia", "minute")
               .agg(F.min(peak(F.col("level"), F.col("at"))).alias("peak"), F.sum("step").alias("step"),
                    F.sum("started").alias("started"), F.min("at").alias("first")))

    before = Window.unboundedPreceding, -1
    earlier = F.coalesce(F.sum("step").over(Window.partitionBy("dia").orderBy("minute").rowsBetween(*before)), F.lit(0))
    days = (minutes.withColumn("earlier", earlier).groupBy("dia")
            .agg(F.min(peak(F.col("earlier") - F.col("peak.minus"), F.col("peak.at"))).alias("peak"), F.sum("step").alias("step"),
                 F.sum("started").alias("started"), F.min("first").alias("first")))

    carried = F.coalesce(F.sum("step").over(Window.orderBy("dia").rowsBetween(*before)), F.lit(0))  # one row per date
    midnight = F.col("dia").cast("timestamp_ntz")
    from_midnight = F.when(F.col("first") > midnight, peak(F.col("carried"), midnight))
    best = F.least(peak(F.col("carried") - F.col("peak.minus"), F.col("peak.at")), from_midnight)
    return (days.withColumn("carried", carried).where("started > 0").withColumn("best", best)
            .select("dia", F.col("started").alias("jobs_started"), (-F.col("best.minus")).alias("peak_jobs"), F.col("best.at").alias("peak_at")))


# --- Expected-result SQL (DuckDB), used by the tests ---------------------------------------------------

PEAK_RUNNING_JOBS_SQL = """
WITH jobs AS (SELECT data_criacao AS s, data_atualizacao AS e FROM gold_jobs WHERE data_atualizacao > data_criacao),
days AS (SELECT CAST(s AS DATE) AS dia, count(*) AS jobs_started FROM jobs GROUP BY 1),
moments AS (SELECT s AS t FROM jobs UNION SELECT CAST(dia AS TIMESTAMP) FROM days),
running AS (SELECT t, (SELECT count(*) FROM jobs WHERE s <= t AND e > t) AS n FROM moments)
SELECT dia, jobs_started, max(n) AS peak_jobs, arg_min(t, (-n, t)) AS peak_at
FROM days JOIN running ON CAST(t AS DATE) = dia GROUP BY dia, jobs_started
"""
