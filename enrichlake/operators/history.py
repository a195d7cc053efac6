"""Headline KPIs as they stood at the end of each day, without a copy of all jobs per day.

A job's state holds from the day it was delivered to the day of its next delivery. Jobs with the same span are summed up
first, so what follows is one row per pair of days, not per job. Minimum and maximum can't be taken back when a state ends;
so each span is cut into blocks of 1, 2, 4, ... days that start at multiples of their length, a few for any span, and a day
combines the one block of each length that holds it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.derive import duration_minutes, success_flag
from ..functions.exact import exact_percentage, rounded_quotient, units_to_decimal
from ..schemas import KEY
from ..sources.feed import arrival_seq
from ..sources.tables import materialize

SUMS = ["jobs", "ok", "contacts", "n_durations", "duration_units"]


def job_spans(bronze: DataFrame, valid: DataFrame, days: DataFrame) -> DataFrame:
    """(first, next, status, contacts, created, updated): each state of each job, from day ``first`` up to before day ``next``.

    ``days`` numbers the dates from 0. A job's creation time is the one that bronze has, else that of its first record.
    """
    state = F.struct("status_processamento", "total_contatos", "data_atualizacao")
    daily = valid.groupBy(KEY, F.to_date("fetched_at").alias("dia")).agg(
        F.max_by(state, arrival_seq()).alias("state"), F.min_by(F.struct("data_criacao"), arrival_seq()).alias("origin"))
    delivered = daily.join(F.broadcast(days), "dia").select(KEY, F.col("day").alias("first"), "state", "origin")  # a row per date
    held = bronze.select(KEY, F.lit(-1).alias("first"), state.alias("state"), F.struct("data_criacao").alias("origin"))
    by_key = Window.partitionBy(KEY).orderBy("first")
    spans = held.unionByName(delivered).withColumns(
        {"next": F.lead("first").over(by_key), "origin": F.first("origin").over(by_key), "first": F.greatest("first", F.lit(0))})
    return spans.select("first", "next", "state.*", "origin.data_criacao")


def kpi_history(bronze: DataFrame, valid: DataFrame, pages: DataFrame) -> DataFrame:
    """One row per date with a landed page: the KPIs over all jobs as known at the end of it.

    Known are the jobs of ``bronze`` merged with all valid records (``valid``) of pages fetched up to then, last arrival first.
    """
    dates = pages.where(F.col("http_status") == 200).select(F.to_date("fetched_at").alias("dia")).distinct()
    days = materialize(dates.select("dia", (F.row_number().over(Window.orderBy("dia")) - 1).alias("day")))
    n = days.count()
    levels = F.sequence(F.lit(0), F.lit(max(n, 1).bit_length() - 1))

    duration = duration_minutes(F.col("data_criacao"), F.col("data_atualizacao"))
    spans = job_spans(bronze, valid, days).withColumn("duration", duration).groupBy("first", F.coalesce("next", F.lit(n)).alias("next")).agg(
        F.count(F.lit(1)).alias("jobs"), F.count_if(success_flag(F.col("status_processamento"))).alias("ok"),
        F.sum("total_contatos").alias("contacts"), F.count("duration").alias("n_durations"),
        F.sum((F.col("duration") * 100).cast("decimal(38,0)")).alias("duration_units"), F.min("duration").alias("low"), F.max("duration").alias("high"))

    # At each length, the span may have one block at its start and one at its end that no longer block takes in.
    start = F.expr("shiftright(first + shiftleft(1, level) - 1, level)")
    end = F.expr("shiftright(next, level)")
    edges = F.array(F.when(start % 2 == 1, start), F.when(end % 2 == 1, end - 1))
    combined = [*[F.sum(c).alias(c) for c in SUMS], F.min("low").alias("low"), F.max("high").alias("high")]
    blocks = (spans.where("first < next").withColumn("level", F.explode(levels)).where(start < end)
              .withColumn("block", F.explode(F.array_compact(edges))).groupBy("level", "block").agg(*combined))
    parts = days.withColumn("level", F.explode(levels)).withColumn("block", F.expr("shiftright(day, level)"))
    found = parts.join(blocks, ["level", "block"], "left").groupBy("dia").agg(*combined)
    jobs, ok = (F.coalesce(c, F.lit(0)).cast("bigint") for c in ("jobs", "ok"))
    return found.select(
        "dia", jobs.alias("total_jobs"), ok.alias("jobs_sucesso"), exact_percentage(ok, jobs, 2, 5).alias("percentual_sucesso"),
        units_to_decimal(rounded_quotient(F.col("duration_units"), F.col("n_durations").cast("decimal(38,0)")), 2, 12).alias("tempo_medio_minutos"),
        F.col("high").cast("decimal(10,2)").alias("tempo_maximo_minutos"), F.col("low").cast("decimal(10,2)").alias("tempo_minimo_minutos"),
        F.col("contacts").cast("bigint").alias("total_contatos_processados"))
