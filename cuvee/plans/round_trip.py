"""Writing a table as CSV and reading it back, to prove nothing is lost."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuvee.operators.checks import union_all
from cuvee.sources.csv import read_csv_inferred, read_csv_typed, write_csv

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
_TIMESTAMPS = (T.TimestampType, T.TimestampNTZType)


def canonical(df: DataFrame) -> DataFrame:
    """Every value as comparable text: numbers as doubles, timestamps to the microsecond."""
    cols: list[Column] = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, _NUMERIC):
            c = c.cast("double").cast("string")
        elif isinstance(f.dataType, _TIMESTAMPS):
            c = F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
        else:
            c = c.cast("string")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def row_digest(df: DataFrame) -> Column:
    """16 bytes that stand for a row's values: each as its length and text, or as missing."""
    values = [F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in df.columns]
    return F.unhex(F.md5(F.concat(*values)))


def csv_round_trip(name: str, df: DataFrame, path: str, text_columns: Sequence[str] = ()) -> DataFrame:
    """Rows written, rows read and rows read differently, per read mode.

    ``df`` should be materialized, since it is both written and compared.
    A read row counts as mismatched when no written row has exactly the same
    values; the comparison is a distributed multiset difference of digests,
    so the rows themselves are never shuffled.
    """
    spark = df.sparkSession
    write_csv(df, path)
    tables = {"written": df, "typed": read_csv_typed(spark, path, df.schema),
              "inferred": read_csv_inferred(spark, path, text_columns)}
    digests = []
    for source, table in tables.items():
        text = canonical(table.select(*df.columns))
        digests.append(text.select(row_digest(text).alias("digest"),
                                   *[F.lit(int(source == s)).cast("long").alias(s) for s in tables]))
    counts = union_all(digests).groupBy("digest").agg(*[F.sum(s).alias(s) for s in tables])
    found = counts.agg(
        *[F.coalesce(F.sum(s), F.lit(0)).alias(s) for s in tables],
        *[F.coalesce(F.sum(F.greatest(F.col(s) - F.col("written"), F.lit(0))), F.lit(0)).alias(f"{s}_mismatched")
          for s in ("typed", "inferred")]).first()
    out = [(name, mode, found["written"], found[mode], found[f"{mode}_mismatched"]) for mode in ("typed", "inferred")]
    schema = "table_name string, mode string, rows_written long, rows_read long, mismatched long"
    return spark.createDataFrame(out, schema)
