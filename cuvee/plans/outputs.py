"""The files a monthly close leaves behind: extracts, report workbooks, tables."""

from __future__ import annotations

import itertools
from collections.abc import Collection, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuvee.operators.ordering import positions
from cuvee.operators.revenue import total_revenue
from cuvee.operators.segmentation import ORDINARY, PREMIUM
from cuvee.schemas import PERIOD, REVENUE_COLUMNS, SEGMENT_COLUMNS
from cuvee.session import qualified
from cuvee.sources import workbooks
from cuvee.sources.csv import read_csv_typed, write_csv
from cuvee.sources.months import path_exists, written_months
from cuvee.sources.tables import conform

EXTRACT_COLUMNS = SEGMENT_COLUMNS
EXTRACT_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("sku", T.StringType()),
    T.StructField("nom_produit", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("total_sales", T.LongType()),
    T.StructField("ca_produit", T.DoubleType()),
    T.StructField("z_score", T.DoubleType()),
])

# Sheet names and file name of the monthly revenue workbook.
DETAIL_SHEET = "CA par produit"
TOTAL_SHEET = "CA total"
REPORT_FILE = "rapport_ca.xlsx"
# Names of the three published tables.
REVENUE_TABLE = "ca_par_produit"
PREMIUM_TABLE = "vins_premium"
ORDINARY_TABLE = "vins_ordinaires"


def number_extract_lines(segmented: DataFrame) -> DataFrame:
    """Line numbers of each month's extracts: descending price, then product_id."""
    rows = segmented.where(F.col("segment").isNotNull()).select(PERIOD, "segment", *EXTRACT_COLUMNS)
    return positions(rows, [PERIOD, "segment"], [F.desc("price"), F.asc("product_id")], name="line")


def write_segment_extracts(lines: DataFrame, dest: str, months: Collection[str] = ()) -> None:
    """One premium and one ordinary CSV extract per month, header, no index.

    Rows are range-partitioned on (month, segment, line) and sorted, so each
    extract is a folder of part files whose name order is line order; no
    extract is ever funnelled through a single task.
    """
    parts = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (lines.repartitionByRange(parts, PERIOD, "segment", "line")
               .sortWithinPartitions(PERIOD, "segment", "line"))
    write_csv(ordered.select(PERIOD, "segment", *EXTRACT_COLUMNS), dest, partition_by=[PERIOD, "segment"])
    # A month without premium (or ordinary) products still gets that extract,
    # with its header only, in place of the lines it may have had.  Segment
    # sizes per month are a bounded table.  ``months`` may name further months,
    # whose extracts are emptied where they exist.
    sizes = {(r[PERIOD], r["segment"]) for r in lines.select(PERIOD, "segment").distinct().collect()}
    spark = lines.sparkSession
    empty = lines.select(*EXTRACT_COLUMNS).limit(0).coalesce(1)
    present = {month for month, _ in sizes}
    old = {m for m in months if m not in present and path_exists(spark, f"{dest.rstrip('/')}/{PERIOD}={m}")}
    for month in sorted(present | old):
        for seg in (PREMIUM, ORDINARY):
            if (month, seg) not in sizes:
                write_csv(empty, f"{dest.rstrip('/')}/{PERIOD}={month}/segment={seg}")


def read_segment_extracts(spark: SparkSession, dest: str) -> DataFrame:
    """The written extracts, typed, with their month and segment."""
    schema = T.StructType(EXTRACT_SCHEMA.fields + [
        T.StructField(PERIOD, T.StringType()), T.StructField("segment", T.StringType())])
    return read_csv_typed(spark, dest, schema)


def _report_writer(dest: str, numeric: list[bool]):
    """Function for ``write_groups`` that writes one month's revenue workbook."""

    def write(period: str, frames: Iterator[pd.DataFrame]) -> pd.DataFrame:
        first = next(frames)
        total = first["chiffre_affaires_total"].iloc[0]
        sizes = []

        def counted() -> Iterator[pd.DataFrame]:
            for frame in itertools.chain([first], frames):
                sizes.append(len(frame))
                yield frame

        path = f"{dest.rstrip('/')}/{PERIOD}={period}/{REPORT_FILE}"
        workbooks.write_workbook(path, [
            (DETAIL_SHEET, workbooks.text_sheet(REVENUE_COLUMNS, numeric, counted())),
            (TOTAL_SHEET, workbooks.sheet_xml(["chiffre_affaires_total"], [[workbooks.Number(total)]])),
        ])
        return pd.DataFrame({PERIOD: [period], "path": [path], "product_rows": [sum(sizes)],
                             "chiffre_affaires_total": [float(total)]})

    return write


REPORT_SCHEMA = "period string, path string, product_rows long, chiffre_affaires_total double"


def check_report_sizes(revenue: DataFrame) -> None:
    """Raise ``SheetTooLarge``, naming the months, where a revenue sheet can't hold its rows."""
    sizes = revenue.groupBy(PERIOD).agg(F.count(F.lit(1)).alias("n"))
    too_big = sizes.where(F.col("n") > workbooks.SHEET_ROW_LIMIT - 1).collect()
    if too_big:
        months = ", ".join(f"{r[PERIOD]} ({r['n']} rows)" for r in too_big)
        raise workbooks.SheetTooLarge(
            f"a revenue sheet holds at most {workbooks.SHEET_ROW_LIMIT - 1} rows; too many in {months}")


def write_report_workbooks(revenue: DataFrame, dest: str) -> DataFrame:
    """One revenue workbook per month: a per-product sheet and a total sheet.

    Each month's rows are encoded in one task, a batch at a time.  The per-product
    sheet's row limit is checked from per-month counts before anything is written.  The total is the exact decimal sum computed by Spark.
    Returns one row per workbook written.
    """
    check_report_sizes(revenue)
    totals = total_revenue(revenue)
    dest = qualified(revenue.sparkSession, dest)
    numeric = workbooks.numeric_columns(revenue.schema, REVENUE_COLUMNS)
    rows = workbooks.as_cell_text(
        revenue.join(F.broadcast(totals), PERIOD).withColumn("_order", F.col("product_id")),
        [*REVENUE_COLUMNS, "chiffre_affaires_total"])
    return workbooks.write_groups(rows, PERIOD, "_order", _report_writer(dest, numeric), REPORT_SCHEMA)


def withdraw_reports(spark: SparkSession, dest: str, months: Collection[str]) -> None:
    """Replace the workbooks that these months have by ones without products."""
    sheets = [(DETAIL_SHEET, workbooks.sheet_xml(list(REVENUE_COLUMNS), [])),
              (TOTAL_SHEET, workbooks.sheet_xml(["chiffre_affaires_total"], [[workbooks.Number("0.0")]]))]
    for month in sorted(set(months) & set(written_months(spark, dest))):
        workbooks.write_bytes(f"{qualified(spark, dest).rstrip('/')}/{PERIOD}={month}/{REPORT_FILE}",
                              workbooks.encode_workbook(sheets))


def _report_reader(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for path in batch["path"]:
            # Read from the store in pieces: a month's workbook is never in memory as a whole.
            with workbooks.open_workbook(path) as book:
                detail = sum(1 for n, _ in workbooks.iter_sheet_rows(book, DETAIL_SHEET) if n > 1)
                total_rows = [cells for n, cells in workbooks.iter_sheet_rows(book, TOTAL_SHEET) if n == 2]
            total = float(total_rows[0][0]) if total_rows and total_rows[0] else None
            out.append((path, detail, total))
        yield pd.DataFrame(out, columns=["path", "product_rows", "chiffre_affaires_total"])


def read_report_workbooks(spark: SparkSession, dest: str, months: Collection[str] | None = None) -> DataFrame:
    """Per written workbook: its month, detail rows and the total sheet's value.

    With ``months`` only their workbooks are read, not those of an earlier run.
    """
    if months is not None and not months:
        return spark.createDataFrame([], f"{PERIOD} string, product_rows long, chiffre_affaires_total double")
    paths = [dest] if months is None else [f"{dest.rstrip('/')}/{PERIOD}={m}/{REPORT_FILE}" for m in sorted(months)]
    files = (spark.read.format("binaryFile").option("pathGlobFilter", REPORT_FILE)
             .option("recursiveFileLookup", "true").load(paths).select("path"))
    read = files.mapInPandas(_report_reader, "path string, product_rows long, chiffre_affaires_total double")
    return read.select(
        F.regexp_extract("path", rf"{PERIOD}=([0-9]{{4}}-[0-9]{{2}})", 1).alias(PERIOD),
        "product_rows", "chiffre_affaires_total")


def published_frames(segmented: DataFrame) -> dict[str, DataFrame]:
    """The three published tables, typed: all rows, premium rows, ordinary rows."""
    return {
        REVENUE_TABLE: conform(segmented, with_z=False),
        PREMIUM_TABLE: conform(segmented.where(F.col("segment") == PREMIUM), with_z=True),
        ORDINARY_TABLE: conform(segmented.where(F.col("segment") == ORDINARY), with_z=True),
    }
