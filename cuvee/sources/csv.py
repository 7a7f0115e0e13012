"""Comma-separated files at the edges of the pipeline.

Spark's CSV defaults differ from plain RFC 4180 files in ways that lose data:
quotes are escaped with a backslash, the writer trims spaces, and a record
that spans lines is split.  These helpers set the options that keep text
exactly: quotes doubled, spaces kept, multi-line records, UTF-8.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuvee.sources.months import REPLACE_PARTITIONS

# Options shared by the writer and the readers.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
}
# Writer: keep leading and trailing spaces; an empty string is written as "".
WRITE_OPTIONS = {
    **CSV_OPTIONS,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quoteAll": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}
# A quoted empty field ("") is an empty string, an unquoted one is NULL.  The
# reader maps both to NULL by default, so quoted empties are read as this
# marker and turned back into empty strings.
_EMPTY_MARK = "\u0001empty\u0001"

# Readers: records may span lines; an unquoted empty field is NULL.
READ_OPTIONS = {
    "emptyValue": _EMPTY_MARK,
    **CSV_OPTIONS,
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite",
              sep: str = ",") -> None:
    """Write ``df`` as CSV with a header (a folder of part files).

    With ``partition_by`` only the partitions present in ``df`` are replaced.
    """
    writer = df.write.mode(mode).options(**WRITE_OPTIONS).option("sep", sep)
    if partition_by:
        writer = writer.options(**REPLACE_PARTITIONS).partitionBy(*partition_by)
    writer.csv(path)


def _restore_empty(df: DataFrame) -> DataFrame:
    cols = [
        F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType, failfast: bool = True,
                   sep: str = ",") -> DataFrame:
    """Read CSV with declared names and types; a malformed value fails the read."""
    return _restore_empty(spark.read.schema(schema).options(**READ_OPTIONS).option("sep", sep)
                          .option("mode", "FAILFAST" if failfast else "PERMISSIVE").csv(path))


def read_csv_inferred(spark: SparkSession, path: str, text_columns: Sequence[str] = (),
                      sep: str = ",") -> DataFrame:
    """Read CSV with inferred types, keeping ``text_columns`` as text.

    Identifiers such as skus look numeric (``00123``) but are text; inference
    would turn them into numbers and lose leading zeros, so they are pinned to
    strings while every other column keeps its inferred type.  The delimiter
    is an argument: Spark does not detect it.
    """
    inferred = spark.read.options(**READ_OPTIONS).option("sep", sep).option("inferSchema", "true").csv(path).schema
    pinned = set(text_columns)
    schema = T.StructType([
        T.StructField(f.name, T.StringType() if f.name in pinned else f.dataType, True)
        for f in inferred.fields
    ])
    return _restore_empty(spark.read.schema(schema).options(**READ_OPTIONS).option("sep", sep).csv(path))
