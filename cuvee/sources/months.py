"""Month-partitioned Parquet outputs: replacing some months and leaving the others alone."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.schemas import PERIOD

# Set on every month-wise write, so that no session setting can widen it.
REPLACE_PARTITIONS = {"partitionOverwriteMode": "dynamic"}


def path_exists(spark: SparkSession, path: str) -> bool:
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def written_months(spark: SparkSession, path: str) -> list[str]:
    """The months that a month-partitioned output has a folder for."""
    if not path_exists(spark, path):
        return []
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    listed = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(place)
    names = [status.getPath().getName() for status in listed]
    return sorted(n.removeprefix(f"{PERIOD}=") for n in names if n.startswith(f"{PERIOD}="))


def write_months(df: DataFrame, path: str, months: Iterable[str] = ()) -> None:
    """Replace the months that ``df`` has rows of, and empty the others of ``months``.

    Without the second step a month that has lost its rows would keep the old
    ones.  Months are a bounded list; no other month is touched.
    """
    df.write.mode("overwrite").options(**REPLACE_PARTITIONS).partitionBy(PERIOD).parquet(path)
    old = [m for m in months if path_exists(df.sparkSession, f"{path}/{PERIOD}={m}")]
    if old:
        filled = {r[PERIOD] for r in df.where(F.col(PERIOD).isin(old)).select(PERIOD).distinct().collect()}
        for month in sorted(set(old) - filled):
            df.drop(PERIOD).limit(0).write.mode("overwrite").parquet(f"{path}/{PERIOD}={month}")
