"""Warehouse tables on Parquet under fixed schemas.

Tables are read under their declared schema, never inferred, and a table folder that does not
exist reads as an empty table. Writes replace a folder or append to it; a merge always writes its
result to a new folder, since Parquet cannot be overwritten while it is being read.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..schemas import LAYER_SCHEMAS


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """No rows under ``schema``; Spark plans joins and unions with it away."""
    return spark.range(1).where("false").select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Scan a Parquet table folder under ``schema``; an absent folder gives an empty table."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return empty_table(spark, schema)
        raise


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Persist ``df`` as Parquet at ``path``."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def table_path(folder: str, name: str) -> str:
    """Location of a source table stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_layer(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of ``feed_pages``, ``bronze_jobs``, ``gold_jobs``, ``run_log`` from a folder."""
    return read_table(spark, table_path(folder, name), LAYER_SCHEMAS[name])


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job output (``spark.checkpoint.dir``)."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder to write to")
    return folder.rstrip("/")


def new_output_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_folder(spark)}/enrichlake/{job}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from there.

    Cuts the lineage (a lost executor does not recompute the upstream plan) and lets a result that
    is read more than once be computed once. The folder is the cluster's ``spark.checkpoint.dir``.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint(eager=True)


def read_jdbc_table(spark: SparkSession, url: str, table: str, schema: StructType, user: str | None = None,
                    password: str | None = None, partition_column: str | None = None, lower=None, upper=None,
                    partitions: int | None = None) -> DataFrame:
    """Read an existing relational table (for example the bronze or gold table of a running
    warehouse) with the built-in ``jdbc`` source, cast to ``schema``.

    Credentials are passed in, never stored. With ``partition_column`` and its bounds the read is
    split into ``partitions`` parallel range queries instead of one connection.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if user is not None:
        reader = reader.option("user", user)
    if password is not None:
        reader = reader.option("password", password)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower))
                  .option("upperBound", str(upper)).option("numPartitions", str(partitions or 8)))
    df = reader.load()
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
