"""Shared fixtures: one local session and builders for small hand-made exports."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import types as T

from cuvee.schemas import ERP_SCHEMA, LINK_SCHEMA, WEB_DATA, WEB_SCHEMA
from cuvee.session import local_session
from cuvee.sources.exports import Exports

FILES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("period", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
    T.StructField("byte_size", T.LongType()),
])
EXPECTED_SCHEMA = T.StructType([
    T.StructField("period", T.StringType()),
    T.StructField("web_clean_rows_expected", T.LongType()),
    T.StructField("ca_total_expected", T.DoubleType()),
    T.StructField("premium_count_expected", T.LongType()),
])


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = local_session(cores=4, shuffle_partitions=8, app_name="cuvee-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="cuvee-test-")


def manifest_rows(periods: list[str], kinds=("erp", "link", "web"), base_id: int = 100) -> list[tuple]:
    """One file per month and kind; ids base_id + 10 * month index + kind index."""
    rows = []
    for m, period in enumerate(periods):
        for k, kind in enumerate(kinds):
            year, month = (int(x) for x in period.split("-"))
            arrived = datetime(year + (month == 12), month % 12 + 1, 14, 8, 0)
            rows.append((file_id(base_id, m, kind), period, kind, f"drops/{period}/{kind}.xlsx", arrived, 1000))
    return rows


def file_id(base_id: int, month_index: int, kind: str) -> int:
    return base_id + 10 * month_index + ("erp", "link", "web").index(kind)


def web_row(file_id_: int, src_row: int, sku, post_type, title, total_sales, **extra) -> tuple:
    """A web export row with the given product fields; other columns NULL unless given."""
    values = {c: None for c in WEB_DATA}
    values.update(sku=sku, post_type=post_type, post_title=title, total_sales=total_sales)
    values.update(extra)
    return (file_id_, src_row) + tuple(values[c] for c in WEB_DATA)


def make_exports(spark: SparkSession, files, erp, link, web, expected=None) -> Exports:
    return Exports(
        files=spark.createDataFrame(files, FILES_SCHEMA),
        erp=spark.createDataFrame(erp, ERP_SCHEMA),
        link=spark.createDataFrame(link, LINK_SCHEMA),
        web=spark.createDataFrame(web, WEB_SCHEMA),
        expected=spark.createDataFrame(expected or [], EXPECTED_SCHEMA),
    )


def handmade_month(period: str = "2024-01", base_id: int = 100, month_index: int = 0,
                   erp_changes=None, link_changes=None, web_changes=None):
    """The hand-made month: six joined products, product 6 premium, total 170.

    Rows are made up for the tests.  ``*_changes`` map a source row number to
    a replacement tuple (or None to delete the row), to build edge cases.
    """
    e, li, w = (file_id(base_id, month_index, k) for k in ("erp", "link", "web"))
    erp = {
        1: (e, 1, 1, 1, None, 1, "instock"),
        2: (e, 2, 1, 1, 10.0, 1, "instock"),
        3: (e, 3, 2, 1, 10.0, 1, "instock"),
        4: (e, 4, 2, 1, 99.0, 1, "instock"),
        5: (e, 5, 3, 1, 10.0, 1, "instock"),
        6: (e, 6, 4, 0, 10.0, 1, "instock"),
        7: (e, 7, 5, 1, 10.0, 1, "instock"),
        8: (e, 8, 6, 1, 70.0, 1, "instock"),
        9: (e, 9, 7, 1, 500.0, 1, "instock"),
        10: (e, 10, None, 1, 8.0, 1, "instock"),
    }
    link = {
        1: (li, 1, 1, "101"), 2: (li, 2, 2, "102"), 3: (li, 3, 3, "103"), 4: (li, 4, 4, "104"),
        5: (li, 5, 5, "gift-5"), 6: (li, 6, 6, "106"), 7: (li, 7, 7, None),
    }
    web = {
        1: web_row(w, 1, "101", "attachment", "Photo", 99),
        2: web_row(w, 2, "101", "product", 'Rosé "A", 75cl', 3),
        3: web_row(w, 3, "102", "product", "B", 0),
        4: web_row(w, 4, "103", "product", "C", 1),
        5: web_row(w, 5, "104", "product", "D", 2),
        6: web_row(w, 6, "gift-5", "product", "E", 4),
        7: web_row(w, 7, "106", "product", "F", 1),
        8: web_row(w, 8, None, None, None, None),
        9: web_row(w, 9, None, "product", "G", 7),
    }
    for table, changes in ((erp, erp_changes), (link, link_changes), (web, web_changes)):
        for key, row in (changes or {}).items():
            if row is None:
                table.pop(key, None)
            else:
                table[key] = row
    return list(erp.values()), list(link.values()), list(web.values())


def handmade_exports(spark: SparkSession, expected=None, **changes) -> Exports:
    erp, link, web = handmade_month(**changes)
    return make_exports(spark, manifest_rows(["2024-01"]), erp, link, web, expected)
