"""The published tables after they were loaded: reading, correcting one month, auditing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.operators.audit import audit_table
from cuvee.operators.checks import GateFailure, union_all
from cuvee.plans.close import CloseOutputs, close_month
from cuvee.plans.outputs import ORDINARY_TABLE, PREMIUM_TABLE, REVENUE_TABLE, published_frames
from cuvee.schemas import PUBLISHED_SCHEMA
from cuvee.sources.exports import Exports
from cuvee.sources.tables import CatalogTarget, JdbcTarget, read_published

TABLES = (REVENUE_TABLE, PREMIUM_TABLE, ORDINARY_TABLE)


def published_rows(spark: SparkSession, target: CatalogTarget | JdbcTarget) -> DataFrame:
    """All rows of the three published tables as they stand, with their table's name."""
    return union_all([
        read_published(spark, target, name).select(F.lit(name).alias("table_name"), *PUBLISHED_SCHEMA.names)
        for name in TABLES])


def replace_month(exports: Exports, month: str, outputs_at: CloseOutputs) -> list[dict]:
    """Close one month again on corrected exports and replace it in every published table.

    The month's blocking gates run before anything is replaced.  Where one fails, the
    failed checks are returned and the month keeps its old rows in all tables; an
    empty list means that the month was replaced.  Other months are never touched.
    """
    try:
        close_month(exports, month, outputs_at)
    except GateFailure as failure:
        return failure.failures
    return []


def audit_store(target: CatalogTarget | JdbcTarget, segmented: DataFrame) -> DataFrame:
    """Missing, changed, repeated and stale rows of the published tables.

    ``segmented`` holds the rows of the months that should be published.  The tables are
    read as they stand; nothing is loaded, repaired or raised.
    """
    spark = segmented.sparkSession
    return union_all([
        audit_table(read_published(spark, target, name).select(*PUBLISHED_SCHEMA.names), expected)
        .select(F.lit(name).alias("table_name"), "*")
        for name, expected in published_frames(segmented).items()])
