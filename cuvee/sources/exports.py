"""The landed exports: the manifest of files and the rows of each export kind.

Rows are located by ``(file_id, src_row)``; their month is the ``period`` of
their file in the manifest.  Nothing here cleans anything.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.schemas import EXPORT_KINDS, PERIOD


@dataclass(frozen=True)
class Exports:
    """The five landed tables of the monthly drops."""

    files: DataFrame
    erp: DataFrame
    link: DataFrame
    web: DataFrame
    expected: DataFrame | None = None

    def restrict_to_files(self, files: DataFrame) -> Exports:
        """The same exports, seen as if only ``files`` had landed.

        The range of their ids reaches the Parquet scans, which skip row groups
        outside it; a semi-join then keeps exactly the chosen files.
        """
        first, last = files.agg(F.min("file_id"), F.max("file_id")).first()

        def keep(rows: DataFrame) -> DataFrame:
            within = rows.where(F.col("file_id").between(F.lit(first), F.lit(last)))
            return within.join(files.select("file_id"), "file_id", "left_semi").select(*rows.columns)

        return Exports(files=files, erp=keep(self.erp), link=keep(self.link), web=keep(self.web),
                       expected=self.expected)

    def restrict_to_periods(self, periods: list[str]) -> Exports:
        """Only the files (and so the rows) of the given months.

        The period filter reaches the manifest scan, and the ids of the files
        that remain cut down the export scans.
        """
        files = self.files.where(F.col(PERIOD).isin(list(periods)))
        expected = self.expected
        if expected is not None:
            expected = expected.where(F.col(PERIOD).isin(list(periods)))
        restricted = self.restrict_to_files(files)
        return Exports(restricted.files, restricted.erp, restricted.link,
                       restricted.web, expected)


def read_exports(spark: SparkSession, data_dir: str) -> Exports:
    """Open the manifest, the three export tables and the expected figures."""

    def table(name: str) -> DataFrame:
        return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))

    expected_path = os.path.join(data_dir, "expected_figures.parquet")
    expected = table("expected_figures") if _exists(spark, expected_path) else None
    return Exports(
        files=table("export_files"),
        erp=table("erp_export"),
        link=table("link_export"),
        web=table("web_export"),
        expected=expected,
    )


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def with_period(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Attach the month of each row's file, as the first column.

    The manifest has one row per landed file, far fewer than export rows, so
    Spark normally broadcasts it from its measured size.
    """
    return rows.join(files.select("file_id", PERIOD), "file_id", "inner").select(PERIOD, *rows.columns)


def complete_periods(files: DataFrame) -> DataFrame:
    """Months whose drop holds at least one erp, one link and one web file."""
    return (
        files.where(F.col("kind").isin(*EXPORT_KINDS))
        .groupBy(PERIOD)
        .agg(F.count_distinct("kind").alias("kinds"))
        .where(F.col("kinds") == len(EXPORT_KINDS))
        .select(PERIOD)
    )
