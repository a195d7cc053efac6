"""Hard negatives for contrastive training: rows of other labels that score high, but safely below a positive.

Scores are inner products of whole numbers. A batch of rows is turned to columns, one per dimension, and scanned for one
anchor at a time, its largest dimensions first. What the dimensions still to come can add or take lies between the sums of
their smallest and largest contributions in that batch, so most rows are dropped from the candidates early: those that can't
reach the best found so far, or can't fall in any window. The few that are left have their exact scores at the end.

Anchors are taken in portions of bounded size that are sent to all tasks; every portion is scanned against all rows. A task
keeps only the best of each anchor, so memory and what is sent on don't grow with the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import new_output_folder
from .text import written
from .vectors import common_length, matrix, usable

ANCHORS = 16_384
STEP = 8
EXACT = 2.0**53


class Columns:
    """A batch of vectors as one column per dimension, with each one's smallest and largest entry; ``of_label`` has the rows of each label."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, x: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.labels, self.columns = ids[order], labels[order], np.ascontiguousarray(x[order].T)
        self.low, self.high = self.columns.min(1), self.columns.max(1)

    def scan(self, anchor: np.ndarray, rows: np.ndarray, least: float, most: float) -> tuple[np.ndarray, np.ndarray]:
        """(rows, scores) of those among ``rows`` that score from ``least`` to ``most``."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort(np.stack([anchor * self.low, anchor * self.high]), axis=0)[:, order]
        rest = np.concatenate([np.cumsum(ends[:, ::-1], axis=1)[:, ::-1], np.zeros((2, 1), ends.dtype)], axis=1)
        score = np.zeros(len(rows), self.columns.dtype)
        for k in range(0, len(order), STEP):
            dims = order[k : k + STEP]
            part = self.columns[dims]
            score = score + anchor[dims] @ (part if len(rows) == part.shape[1] else part[:, rows])
            to_come = rest[:, min(k + STEP, len(order))]
            able = (score + to_come[1] >= least) & (score + to_come[0] <= most)
            if not able.all():
                rows, score = rows[able], score[able]
            if not len(rows):
                break
        return rows, score


def _best(ids: np.ndarray, scores: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` highest scores with their ids, ties by the smaller id."""
    if len(ids) > 4 * most:
        enough = scores >= np.partition(scores, len(scores) - most)[len(scores) - most]
        ids, scores = ids[enough], scores[enough]
    top = np.lexsort((ids, -scores))[:most]
    return ids[top], scores[top]


def _search(rows: DataFrame, length: int, scale: int, anchors: dict, most: int) -> DataFrame:
    """(anchor, goal, id, score): per task, the ``most`` best rows for every goal of every anchor of the portion.

    Without ``windows`` an anchor's goal 0 is another row of its label; else goal k is a row of another label in window k.
    """
    shared = rows.sparkSession.sparkContext.broadcast(anchors)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a = shared.value
        windows = a.get("windows")
        none = (np.zeros(0, np.int64), np.zeros(0))
        best: dict = {}
        for batch in batches:
            fits, x = matrix(batch.column(2), length)
            if not len(fits):
                continue
            x = whole(x, scale)
            ids, labels = (batch.column(c).to_numpy()[fits] for c in (0, 1))
            kind = float if max(np.abs(x).max(), 1) * a["peak"] * length < EXACT else object
            columns = Columns(ids, labels, x.astype(kind))
            every = np.arange(len(fits))
            alike = {v: every[columns.labels == v] for v in np.unique(columns.labels)}
            others = {v: every[columns.labels != v] for v in np.unique(a["labels"])}
            for k, anchor in enumerate(a["vectors"]):
                label = a["labels"][k]
                goals = [(-np.inf, np.inf)] if windows is None else windows[k]
                worst = [best[k, g][1][-1] if len(best.get((k, g), none)[1]) == most else -np.inf for g in range(len(goals))]
                floors = [max(low, w) for (low, _), w in zip(goals, worst)]
                open_goals = [g for g, (_, high) in enumerate(goals) if floors[g] <= high]
                near = alike.get(label, every[:0]) if windows is None else others[label]
                if windows is None:
                    near = near[columns.ids[near] != a["ids"][k]]
                if not open_goals or not len(near):
                    continue
                found, scores = columns.scan(anchor.astype(kind), near, min(floors[g] for g in open_goals), max(goals[g][1] for g in open_goals))
                for g in open_goals:
                    fit = (scores >= floors[g]) & (scores <= goals[g][1])
                    if fit.any():
                        had = best.get((k, g), none)
                        best[k, g] = _best(np.append(had[0], columns.ids[found[fit]]), np.append(had[1], scores[fit]), most)
        if best:
            sizes = [len(v[0]) for v in best.values()]
            at = np.repeat(np.array(list(best), np.int32).reshape(-1, 2), sizes, axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(at[:, 0]), pa.array(at[:, 1]), pa.array(np.concatenate([v[0] for v in best.values()])),
                                              pa.array([int(s) for v in best.values() for s in v[1]], pa.int64())], names=["anchor", "goal", "id", "score"])

    found = rows.mapInArrow(run, "anchor int, goal int, id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("anchor", "goal").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= most)


def whole(x: np.ndarray, scale: int) -> np.ndarray:
    """Entries rounded down to whole numbers of steps of ``1 / scale``."""
    return np.floor(x * scale)


def mine(rows: DataFrame, is_anchor: Column, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
         positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows that ``is_anchor`` names.

    An anchor's positives are its ``positives`` best other rows of the same label; for each, its negatives are the
    ``negatives`` best rows of another label that score from ``low`` to ``high`` percent of the positive. Ties go to the
    smaller id. Rows with a null id, label or vector, a null or non-finite entry, or another length than most take no part.
    Of rows that repeat an id, none is the other's positive; otherwise each counts by itself.
    """
    chosen = F.coalesce(is_anchor, F.lit(False)).alias("chosen")
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("vector"), chosen)
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull())
    length = common_length(rows, "vector")
    anchors = rows.where(F.col("chosen") & usable(F.col("vector")) & (F.size("vector") == length)).select("id", "label", "vector")
    portions = max(1, -(-anchors.count() // ANCHORS))
    anchors = written(anchors.repartition(portions).withColumn("portion", F.spark_partition_id()), "anchors")
    rows = rows.select("id", "label", "vector")
    out = new_output_folder(rows.sparkSession, "hard-negatives")
    for k in range(portions):
        table = anchors.where(F.col("portion") == k).toPandas()
        x = whole(np.array(table["vector"].tolist(), float).reshape(len(table), length), scale)
        portion = {"ids": table["id"].to_numpy(), "labels": table["label"].to_numpy(), "vectors": x, "peak": np.abs(x).max(initial=1)}
        near = _search(rows, length, scale, portion, positives).toPandas().sort_values(["anchor", "rank"])
        windows: list = [[] for _ in range(len(table))]
        for at, score in zip(near["anchor"], near["score"]):
            windows[at].append((-(-low * score // 100), high * score // 100))
        found = _search(rows, length, scale, portion | {"windows": windows}, negatives)
        pairs = pd.DataFrame({"anchor": near["anchor"], "goal": near["rank"] - 1, "anchor_id": portion["ids"][near["anchor"]],
                              "positive_id": near["id"], "positive_score": near["score"]})
        known = rows.sparkSession.createDataFrame(pairs, "anchor int, goal int, anchor_id bigint, positive_id bigint, positive_score bigint")
        found.join(F.broadcast(known), ["anchor", "goal"]).select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        ).write.mode("append").parquet(out)
    return rows.sparkSession.read.parquet(out)
