"""Tables as CSV files that lose nothing, for use outside the warehouse.

NULL is an empty field, the empty string a quoted one (``""``); quotes inside are doubled, and spaces, line breaks and
backslashes stay as they are. Any CSV reader reads the files; one that tells ``""`` from an empty field gets every value back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# What both directions agree on. Timestamps keep their microseconds.
FORMAT = {
    "header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write ``df`` to the new folder ``path``, each file with a header and at most ``rows_per_file`` rows."""
    df.write.options(**FORMAT, nullValue="", emptyValue='""', maxRecordsPerFile=rows_per_file).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows that ``write_csv`` wrote. Files are read whole, since values may hold line breaks."""
    # The reader wants a text that stands for NULL where a field is empty: one that no value can be equal to.
    missing = uuid.uuid4().hex
    return spark.read.schema(schema).options(**FORMAT, multiLine="true", nullValue=missing, emptyValue="", mode="FAILFAST").csv(path)
