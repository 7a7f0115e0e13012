"""Correcting one published month, auditing the store, and closes that leave nothing half done."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cuvee.plans import outputs
from cuvee.plans.close import CloseOutputs, close_months
from cuvee.plans.store import TABLES, audit_store, published_rows, replace_month
from cuvee.session import stage_table
from cuvee.sources.exports import Exports
from cuvee.sources.months import written_months
from cuvee.sources.tables import publish_tables, read_published
from tests.conftest import handmade_month, make_exports, manifest_rows

MONTHS = ["2024-01", "2024-02"]


@pytest.fixture()
def two_months(spark) -> Exports:
    months = [handmade_month(period=m, month_index=i) for i, m in enumerate(MONTHS)]
    erp, link, web = (sum((month[kind] for month in months), []) for kind in range(3))
    return make_exports(spark, manifest_rows(MONTHS), erp, link, web)


def with_prices(exports: Exports, price) -> Exports:
    return Exports(exports.files, exports.erp.withColumn("price", price), exports.link, exports.web, exports.expected)


def rows_of(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def test_corrected_month_replaces_only_itself_in_every_table(spark, two_months, scratch):
    outs = CloseOutputs(scratch)
    close_months(two_months, outs)
    before = published_rows(spark, outs.published)
    january = rows_of(before.where("period = '2024-01'"))
    assert before.where("table_name = 'vins_premium' and period = '2024-02'").count() == 1
    # Two prices, so no product is premium any more.
    corrected = with_prices(two_months, F.when(F.col("product_id") % 2 == 0, 10.0).otherwise(20.0))
    for _ in range(2):
        assert replace_month(corrected, "2024-02", outs) == []
        after = published_rows(spark, outs.published)
        assert rows_of(after.where("period = '2024-01'")) == january
        february = after.where("period = '2024-02'")
        assert {r["price"] for r in february.collect()} == {10.0, 20.0}
        assert {r["table_name"]: r["count"] for r in february.groupBy("table_name").count().collect()} == {
            "ca_par_produit": 6, "vins_ordinaires": 6}


def test_failing_correction_changes_no_table(spark, two_months, scratch):
    outs = CloseOutputs(scratch)
    close_months(two_months, outs)
    before = rows_of(published_rows(spark, outs.published))
    failures = replace_month(with_prices(two_months, F.lit(10.0)), "2024-02", outs)
    assert {f["check"] for f in failures} == {"spread", "partition"}
    assert rows_of(published_rows(spark, outs.published)) == before
    no_web = two_months.restrict_to_files(two_months.files.where("kind <> 'web'"))
    assert {f["check"] for f in replace_month(no_web, "2024-02", outs)} == {"drop_complete"}
    assert rows_of(published_rows(spark, outs.published)) == before


def test_audit_finds_damage_in_the_store_and_none_without(spark, two_months, scratch):
    outs = CloseOutputs(scratch)
    result = close_months(two_months, outs)
    assert audit_store(outs.published, result.rows).count() == 0
    # Product 1 is lost, 2 changed, 3 stored twice, and 4 copied to another month.
    product = F.col("product_id")
    months = F.when(product == 3, F.array("period", "period")).when(product == 4, F.array("period", F.lit("old")))
    damaged = {
        name: stage_table(read_published(spark, outs.published, name).where(product != 1)
                          .withColumn("ca_produit", F.when(product == 2, -1.0).otherwise(F.col("ca_produit")))
                          .withColumn("period", F.explode(F.coalesce(months, F.array("period")))), name)
        for name in TABLES}
    publish_tables(damaged, outs.published)
    found = {(r["period"], r["product_id"], r["issue"], r["stored_rows"])
             for r in audit_store(outs.published, result.rows).where("table_name = 'ca_par_produit'").collect()}
    assert found == {("old", 4, "stale", 2)} | {
        (m, p, issue, n) for m in MONTHS for p, issue, n in ((1, "missing", 0), (2, "changed", 1), (3, "repeated", 2))}
    premium = audit_store(outs.published, result.rows).where("table_name = 'vins_premium'")
    assert premium.count() == 0


def test_report_of_a_withdrawn_month_is_emptied(spark, two_months, scratch):
    outs = CloseOutputs(scratch)
    close_months(two_months, outs)
    flat = F.when(F.col("file_id") >= 110, 10.0).otherwise(F.col("price"))
    close_months(with_prices(two_months, flat), outs)
    reports = {r["period"]: tuple(r)[1:] for r in outputs.read_report_workbooks(spark, outs.path("reports")).collect()}
    assert reports == {"2024-01": (6, 170.0), "2024-02": (0, 0.0)}
    assert written_months(spark, outs.path("reports")) == MONTHS
    only = outputs.read_report_workbooks(spark, outs.path("reports"), ["2024-01"])
    assert [r["period"] for r in only.collect()] == ["2024-01"]
    assert outputs.read_report_workbooks(spark, outs.path("reports"), []).count() == 0
