"""Changes to a whole workspace: its current name everywhere, and its removal from every layer, landed pages included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import parse_object
from ..schemas import KEY
from ..sources.tables import materialize
from .gold import cascade_delete
from .merge import has_at_most
from .records import resolve_aliases

EPOCH = dt.datetime(1970, 1, 1)


def outdated_names(bronze: DataFrame, gold: DataFrame) -> DataFrame:
    """(id_workspace, current): the current name of each workspace that has a row with another name or none.

    Current is the name of the row updated last in either table; rows without a name don't count, and one without an
    update time counts as the earliest. Of equal times bronze comes before gold, then the smallest job key.
    """
    age = F.lit(EPOCH).cast("timestamp_ntz") - F.col("data_atualizacao")  # the latest is the smallest
    rows = [df.select("id_workspace", "nome_workspace", F.struct(age.isNull(), age, F.lit(i), F.col(KEY)).alias("rank"))
            for i, df in enumerate((bronze, gold))]
    name = F.coalesce("nome_workspace", F.lit(""))
    per = rows[0].unionByName(rows[1]).groupBy("id_workspace").agg(
        F.min_by("nome_workspace", F.when(name != "", F.col("rank"))).alias("current"), F.min(name).alias("low"), F.max(name).alias("high"))
    return per.where(F.col("current").isNotNull() & (F.col("low") != F.col("high"))).select("id_workspace", "current")


def apply_workspace_renames(bronze: DataFrame, gold: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bronze and gold with each workspace's current name in all its rows; every other column stays, load times too.

    Only workspaces with outdated rows are looked up, so what is joined stays small however many workspaces there are.
    """
    names = materialize(outdated_names(bronze, gold))
    if has_at_most(names, 200_000):
        names = F.broadcast(names)
    name = F.coalesce("current", "nome_workspace")
    renamed = [df.join(names, "id_workspace", "left").withColumn("nome_workspace", name).select(*df.columns) for df in (bronze, gold)]
    return renamed[0], renamed[1]


def largest_workspace(bronze: DataFrame) -> str | None:
    """The workspace with most bronze rows, of equals the smallest id; None if bronze is empty."""
    top = bronze.groupBy("id_workspace").count().orderBy(F.col("count").desc(), "id_workspace").first()
    return top and top["id_workspace"]


def purged_elements(pages: DataFrame, workspace: str, deleted: DataFrame) -> DataFrame:
    """(fetch_id, gone): positions in ``data`` of the elements that belong to ``workspace`` or to a job key in ``deleted``.

    Fields are read with their English aliases. An element that is no JSON object belongs to the workspace if its text
    contains the id. Only pages with such elements have a row.
    """
    record, key = F.col("record"), F.lower(KEY)
    fields = resolve_aliases(pages.select("fetch_id", F.posexplode("data").alias("pos", "record")))
    broken = record.contains(workspace) & parse_object(record, "id_workspace string").isNull()
    # An element without a key gets a lookup value of its own, so that a shuffle by key spreads such elements.
    read = fields.select("fetch_id", "pos", ((F.col("id_workspace") == workspace) | broken).alias("own"),
                         F.coalesce(key, F.concat_ws("/", "fetch_id", "pos")).alias("lookup"))
    known = deleted.select(F.col(KEY).alias("lookup")).distinct().withColumn("deleted", F.lit(True))
    if has_at_most(deleted, 200_000):
        known = F.broadcast(known)
    gone = read.join(known, "lookup", "left").where(F.col("own") | F.col("deleted"))
    return gone.groupBy("fetch_id").agg(F.collect_set("pos").alias("gone"))


def purge_workspace(pages: DataFrame, bronze: DataFrame, gold: DataFrame, workspace: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Landed pages, bronze and gold without one workspace; the pages have one more column, ``removed``.

    Bronze loses the workspace's rows, gold those with their keys and its own rows of the workspace. Landed pages lose the
    elements of both kinds, so a rebuild from them brings nothing back; all others keep their text and order.
    """
    deleted = materialize(bronze.where(F.col("id_workspace") == workspace).select(KEY))
    kept_bronze, kept_gold = cascade_delete(bronze, gold, workspace)
    kept_gold = kept_gold.where(~F.col("id_workspace").eqNullSafe(workspace))

    gone = materialize(purged_elements(pages, workspace, deleted))
    if has_at_most(gone, 200_000):
        gone = F.broadcast(gone)
    data = F.when(F.col("gone").isNull(), F.col("data")).otherwise(F.filter("data", lambda _, i: ~F.array_contains("gone", i)))
    removed = F.coalesce(F.array_size("gone"), F.lit(0)).cast("bigint")
    cleaned = pages.join(gone, "fetch_id", "left").withColumns({"data": data, "removed": removed}).select(*pages.columns, "removed")
    return cleaned, kept_bronze, kept_gold


# --- Expected-result SQL (DuckDB), used by the tests ---------------------------------------------------

APPLY_WORKSPACE_RENAMES_SQL = """
WITH named AS (
  SELECT id_workspace, nome_workspace, data_atualizacao, 0 AS layer, id_enriquecimento FROM bronze_jobs WHERE nome_workspace <> ''
  UNION ALL SELECT id_workspace, nome_workspace, data_atualizacao, 1, id_enriquecimento FROM gold_jobs WHERE nome_workspace <> ''
), current AS (
  SELECT id_workspace, nome_workspace AS name FROM named
  QUALIFY row_number() OVER (PARTITION BY id_workspace ORDER BY data_atualizacao DESC NULLS LAST, layer, id_enriquecimento) = 1
)
SELECT g.* REPLACE (coalesce(c.name, g.nome_workspace) AS nome_workspace) FROM gold_jobs g LEFT JOIN current c USING (id_workspace)
"""
