"""Publishing result tables to a relational store, and reading them back.

Two targets share one interface.  ``CatalogTarget`` keeps the tables as
Parquet tables of the Spark catalog, partitioned by month, so one month can be
replaced without touching the others.  ``JdbcTarget`` loads a database through
Spark's JDBC writer, one transaction per partition; it replaces whole tables.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.schemas import PERIOD, PUBLISHED_SCHEMA
from cuvee.sources.months import path_exists


class PublishError(RuntimeError):
    """Loading failed; the message never carries the connection URL."""


@dataclass(frozen=True)
class CatalogTarget:
    """Parquet tables registered in the session catalog, one folder each."""

    database: str
    location: str

    def table_name(self, name: str) -> str:
        return f"{self.database}.{name}"

    def table_path(self, name: str) -> str:
        return f"{self.location.rstrip('/')}/{name}"


@dataclass(frozen=True)
class JdbcTarget:
    """A database reached through JDBC; ``properties`` holds user, driver, ..."""

    url: str
    properties: dict = field(default_factory=dict)


def conform(df: DataFrame, with_z: bool) -> DataFrame:
    """Cast to the published column types; ``z_score`` NULL when not carried."""
    cols = []
    for f in PUBLISHED_SCHEMA.fields:
        if f.name == "z_score" and not with_z:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def _redact(error: Exception, target: JdbcTarget) -> PublishError:
    text = str(error).replace(target.url, "<connection url>")
    return PublishError(f"publishing failed: {text}")


def _ensure_catalog_table(spark: SparkSession, target: CatalogTarget, name: str, df: DataFrame) -> None:
    """Create the table, over the files its folder may already hold.

    The overwrite mode is stored with the table, so every insert replaces only
    the months it brings, whatever the session's setting.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {target.database}")
    if not spark.catalog.tableExists(target.table_name(name)):
        location = target.table_path(name).replace("'", "\\'")
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
        spark.sql(f"CREATE TABLE {target.table_name(name)} ({columns}) USING parquet "
                  f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({PERIOD}) LOCATION '{location}'")
        if path_exists(spark, target.table_path(name)):
            spark.catalog.recoverPartitions(target.table_name(name))


def publish_tables(tables: dict[str, DataFrame], target: CatalogTarget | JdbcTarget,
                   months: Collection[str] | None = None) -> None:
    """Load every named table, replacing earlier contents.

    All inputs are checked before anything is written.  With ``months`` only
    those months are replaced, in every table, also where they have no rows
    now; otherwise each table is replaced whole.  Loading twice leaves one copy
    either way.
    """
    missing = [name for name, df in tables.items() if df is None]
    if missing:
        raise PublishError(f"missing input tables: {', '.join(missing)}")
    if isinstance(target, JdbcTarget):
        if months is not None:
            raise PublishError("a JDBC target replaces whole tables; month-wise replacement is not supported")
        for name, df in tables.items():
            try:
                df.write.jdbc(target.url, name, mode="overwrite", properties=dict(target.properties))
            except Exception as error:
                raise _redact(error, target) from None
        return
    for name, df in tables.items():
        spark, table = df.sparkSession, target.table_name(name)
        _ensure_catalog_table(spark, target, name, df)
        df.select(*spark.table(table).columns).write.insertInto(table, overwrite=True)
        stored = {r[0].removeprefix(f"{PERIOD}=") for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
        filled = {r[PERIOD] for r in df.select(PERIOD).distinct().collect()}
        for month in sorted((stored if months is None else stored & set(months)) - filled):
            nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in df.schema.fields
                                if f.name != PERIOD)
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({PERIOD} = '{month}') SELECT {nothing} WHERE false")
        spark.catalog.refreshTable(table)


def read_published(spark: SparkSession, target: CatalogTarget | JdbcTarget, name: str) -> DataFrame:
    """The rows of a published table as they stand in the store."""
    if isinstance(target, JdbcTarget):
        try:
            return spark.read.jdbc(target.url, name, properties=dict(target.properties))
        except Exception as error:
            raise _redact(error, target) from None
    if spark.catalog.tableExists(target.table_name(name)):
        spark.catalog.refreshTable(target.table_name(name))
        return spark.table(target.table_name(name))
    try:
        return spark.read.schema(PUBLISHED_SCHEMA).parquet(target.table_path(name))
    except AnalysisException:
        return spark.createDataFrame([], PUBLISHED_SCHEMA)
