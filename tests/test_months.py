"""Replacing one month leaves the others alone and keeps nothing stale, whatever the session's settings."""

from __future__ import annotations

import pytest

from cuvee.plans.close import CloseOutputs, close_months, close_month
from cuvee.plans.outputs import read_segment_extracts
from cuvee.sources.months import write_months
from cuvee.sources.tables import read_published
from tests.conftest import file_id, handmade_month, make_exports, manifest_rows

MONTHS = ["2024-01", "2024-02"]
TABLES = ("ca_par_produit", "vins_premium", "vins_ordinaires")


@pytest.fixture()
def static_overwrite(spark):
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    yield
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)


def two_months(spark, second_changes=None):
    one = handmade_month("2024-01", month_index=0)
    two = handmade_month("2024-02", month_index=1, **(second_changes or {}))
    return make_exports(spark, manifest_rows(MONTHS), *[a + b for a, b in zip(one, two)])


def stored(spark, out):
    return {t: sorted((r["period"], r["product_id"], r["price"]) for r in read_published(spark, out.published, t).collect())
            for t in TABLES}


def test_a_month_closed_again_replaces_all_its_rows_and_no_others(spark, scratch, static_overwrite):
    out = CloseOutputs(f"{scratch}/close")
    assert close_months(two_months(spark), out).published_months == MONTHS
    before = stored(spark, out)
    assert {p for p, _, _ in before["vins_premium"]} == set(MONTHS)

    # Product 6 now costs little more than the others, so the month has no premium product.
    erp = file_id(100, 1, "erp")
    cheaper = {"erp_changes": {8: (erp, 8, 6, 1, 11.0, 1, "instock"), 3: (erp, 3, 2, 1, 9.0, 1, "instock")}}
    close_month(two_months(spark, cheaper), "2024-02", out)
    after = stored(spark, out)
    for table in TABLES:
        assert [r for r in after[table] if r[0] == "2024-01"] == [r for r in before[table] if r[0] == "2024-01"]
    assert not [r for r in after["vins_premium"] if r[0] == "2024-02"]
    assert len([r for r in after["vins_ordinaires"] if r[0] == "2024-02"]) == 6
    lines = read_segment_extracts(spark, out.path("extracts")).select("period", "segment").distinct().collect()
    assert {tuple(r) for r in lines} == {("2024-01", "premium"), ("2024-01", "ordinary"), ("2024-02", "ordinary")}


def test_a_month_that_now_fails_is_withdrawn(spark, scratch, static_overwrite):
    out = CloseOutputs(f"{scratch}/close")
    close_months(two_months(spark), out)
    web = file_id(100, 1, "web")
    broken = {"web_changes": {n: None for n in range(1, 10)}}
    assert web and close_months(two_months(spark, broken), out).published_months == ["2024-01"]
    for table, rows in stored(spark, out).items():
        assert {r[0] for r in rows} == {"2024-01"}, table
    assert {r[0] for r in read_segment_extracts(spark, out.path("extracts")).select("period").collect()} == {"2024-01"}
    clean = spark.read.parquet(out.path("clean/erp"))
    assert {r[0] for r in clean.select("period").distinct().collect()} == {"2024-01"}


def test_write_months_empties_only_the_named_months(spark, scratch):
    rows = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "period string, n int")
    write_months(rows, f"{scratch}/t")
    write_months(rows.where("period = 'a'").withColumn("n", rows.n + 10), f"{scratch}/t", ["a", "b"])
    assert sorted((r["period"], r["n"]) for r in spark.read.parquet(f"{scratch}/t").collect()) == [("a", 11), ("c", 3)]


def test_verification_reports_a_row_lost_from_the_loaded_tables(spark, data_root, tmp_path):
    from cuvee.plans import jobs
    from cuvee.session import WORK_DIR_CONF

    spark.conf.set(WORK_DIR_CONF, str(tmp_path))
    try:
        folder = f"{data_root}/sf0.001"
        assert not jobs.verify_published_tables(spark, folder).where("not passed and check like '%count%'").count()
        out = jobs._outputs(spark, folder, "publish_result_tables")
        table = out.published.table_name("ca_par_produit")
        month = spark.table(table).agg({"period": "max"}).first()[0]
        rows = spark.createDataFrame(spark.table(table).where(f"period = '{month}'").collect()[1:], spark.table(table).schema)
        rows.write.insertInto(table, overwrite=True)
        lost = jobs.verify_published_tables(spark, folder).where("not passed").select("period").distinct().collect()
        assert month in {r[0] for r in lost}
    finally:
        spark.conf.unset(WORK_DIR_CONF)
