"""Completed link sheets, restated runs, revenue drivers and table audits, on rows made up for the tests."""

from __future__ import annotations

import os
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cuvee.operators.analytics import dashboard_summary
from cuvee.operators.audit import audit_table
from cuvee.operators.history import revenue_change_drivers
from cuvee.operators.link_repair import carried_links, completed_links, recovered_products
from cuvee.operators.reconcile import bridge_join
from cuvee.operators.restatement import compare_views
from cuvee.plans import jobs
from cuvee.plans.monthly import MonthlyClose
from cuvee.session import work_dir
from cuvee.sources.exports import read_exports
from tests.conftest import handmade_month, make_exports, manifest_rows, web_row

ERP = "period string, product_id long, price double, stock_quantity long, stock_status string"
WEB = "period string, sku string, post_title string, total_sales long"


def months_of_links(seed: int):
    """Months with gaps, missing link sheets, null ids and products that share a sku."""
    made = random.Random(seed)
    months = ["2023-11", "2023-12", "2024-01", "2024-03", "2024-04"]
    erp = [(m, p, 10.0 + p, 1, "instock") for m in months for p in range(12) if made.random() < 0.8]
    links = [(m, p, made.choice([None, f"w{p}", f"w{p % 5}", f"w{p} "])) for m in months if m != "2024-03"
             for p in range(12) if made.random() < 0.6]
    web = [(m, f"w{s}", f"Wine {s}", made.choice([None, 0, 3])) for m in months for s in range(12) if made.random() < 0.8]
    return erp, links, web


@pytest.mark.parametrize("seed", range(4))
def test_recovered_products_match_brute_force(spark, seed):
    erp, links, web = months_of_links(seed)
    ids = {(m, p): w for m, p, w in links if w is not None}
    sold = {(m, s): (title, units) for m, s, title, units in web}
    used = {(m, ids[m, p]) for m, p, *_ in erp if (m, ids.get((m, p))) in sold}
    expected = {}
    for month, product, price, *_ in sorted(erp):
        earlier = [m for m, p in ids if p == product and m < month]
        if (month, product) not in ids and earlier:
            sku = ids[max(earlier), product]
            if (month, sku) in sold and (month, sku) not in used:
                title, units = sold[month, sku]
                used.add((month, sku))
                expected[month, product] = (sku, max(earlier), title, price, units, units and price * units)
    frames = (spark.createDataFrame(erp, ERP), spark.createDataFrame(links, "period string, product_id long, id_web string"),
              spark.createDataFrame(web, WEB))
    joined = bridge_join(*frames)
    recovered = recovered_products(*frames, joined)
    assert {tuple(r[:2]): tuple(r[2:]) for r in recovered.collect()} == expected
    assert expected
    # Joining through the completed sheets gives the joined and the recovered products.
    again = bridge_join(frames[0], completed_links(frames[1], recovered), frames[2])
    key = ("period", "product_id", "sku")
    assert sorted(again.select(*key).collect()) == sorted(joined.select(*key).union(recovered.select(*key)).collect())


def test_carried_links_never_look_ahead(spark):
    erp = spark.createDataFrame([("2024-01", 1, 5.0), ("2024-03", 1, 5.0)], "period string, product_id long, price double")
    links = spark.createDataFrame([("2024-02", 1, "a"), ("2024-03", 1, None), ("2024-04", 1, "b")],
                                  "period string, product_id long, id_web string")
    assert [tuple(r) for r in carried_links(erp, links).collect()] == [("2024-03", 1, 5.0, "a", "2024-02")]


def test_repair_job_writes_completed_sheets(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    recovered = jobs.repair_link_sheets(spark, folder)
    sheets = spark.read.parquet(f"{work_dir(spark, folder, 'repair_link_sheets')}/link_sheets")
    assert recovered.count() > 0
    assert sheets.where(F.col("link_period").isNotNull()).count() == recovered.count()
    # The sheet that never arrived exists now.
    assert sheets.where("period = '2024-12'").count() == recovered.where("period = '2024-12'").count() > 0


def test_late_files_add_remove_and_change_products(spark):
    erp, link, web = handmade_month()
    # A file that landed late comes first in source order: it renames the web id of product 2
    # to one that is not sold, links product 7, and leaves the others to the file on time.
    late = (90, "2024-01", "link", "drops/2024-01/late.xlsx", datetime(2024, 2, 20), 10)
    link += [(90, 1, 2, "gone"), (90, 2, 7, "107")]
    web.append(web_row(web[0][0], 10, "107", "product", "H", 1))
    exports = make_exports(spark, [*manifest_rows(["2024-01"]), late], erp, link, web)
    run = exports.restrict_to_files(exports.files.where("file_id <> 90"))
    views = [MonthlyClose(view).segmented for view in (run, exports)]
    changes = {r["product_id"]: r for r in compare_views(
        *views, names=("run", "final"), only_before="removed", only_after="added").collect()}
    assert {p: r["change"] for p, r in changes.items()} == {2: "removed", 7: "added", 6: "changed"}
    # Product 7 costs 500, so product 6 is premium no longer.
    assert (changes[6]["run_segment"], changes[6]["final_segment"]) == ("premium", "ordinary")
    assert changes[7]["run_ca"] is None and changes[2]["final_ca"] is None


def test_months_without_late_files_are_not_restated(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    late = {r["period"] for r in jobs.late_file_report(spark, folder).collect()}
    restated = jobs.restate_scheduled_runs(spark, folder)
    assert {r["period"] for r in restated.select("period").distinct().collect()} <= late
    assert read_exports(spark, folder).files.where(~F.col("period").isin(list(late))).count() > 0


def test_revenue_change_splits_without_remainder(spark):
    rows = [("2023-12", 1, 10.0, 5), ("2023-12", 2, 4.0, 1), ("2023-12", 3, 7.0, None),
            ("2024-01", 1, 12.0, 3), ("2024-01", 3, 7.0, 2), ("2024-03", 1, 1.0, 1)]
    df = spark.createDataFrame(rows, "period string, product_id long, price double, total_sales long")
    assert [tuple(r) for r in revenue_change_drivers(df).collect()] == [("2024-01", -4.0, 10.0, -24.0, 14.0, -4.0)]


def test_audit_names_each_kind_of_damage(spark):
    schema = "period string, product_id long, sku string, ca_produit double, z_score double"
    right = [("m", i, f"s{i}", float(i), None if i % 2 else 0.5) for i in range(8)]
    expected = spark.createDataFrame(right, schema)
    stored = [*right[2:], right[2], right[2], ("old", 1, "s1", 1.0, None), (None, None, "?", 2.0, None)]
    stored[1] = ("m", 3, "S3", 3.0, None)
    stored[2] = ("m", 4, "s4", 4.0 + 5e-7, 0.5)
    stored[3] = ("m", 5, "s5", 5.0, 0.0)
    found = {tuple(r[:2]): tuple(r[2:]) for r in audit_table(spark.createDataFrame(stored, schema), expected).collect()}
    assert found == {("m", 0): ("missing", 0, 0.0, None), ("m", 1): ("missing", 0, 1.0, None),
                     ("m", 2): ("repeated", 3, 2.0, 2.0), ("m", 3): ("changed", 1, 3.0, 3.0),
                     ("m", 5): ("changed", 1, 5.0, 5.0), ("old", 1): ("stale", 1, None, 1.0),
                     (None, None): ("stale", 1, None, 2.0)}
    assert audit_table(expected.repartition(3), expected).count() == 0


def test_dashboard_counts_products_once_per_bucket(spark):
    made = random.Random(4)
    rows = [(month, product, made.choice(["premium", "ordinary"]), made.randrange(5), made.randrange(1000) / 100)
            for month in ("2023-12", "2024-01", "2024-03", "2024-04") for product in range(8) if made.random() < 0.7]
    got = dashboard_summary(spark.createDataFrame(
        rows, "period string, product_id long, segment string, total_sales long, ca_produit double"))
    buckets = {"month": lambda m: m, "quarter": lambda m: f"{m[:4]}-Q{(int(m[5:]) + 2) // 3}", "year": lambda m: m[:4],
               "all": lambda m: "all"}
    expected = set()
    for grain, of in buckets.items():
        for bucket in {of(r[0]) for r in rows}:
            here = [r for r in rows if of(r[0]) == bucket]
            for segment in ("premium", "ordinary", "all"):
                some = [r for r in here if segment in (r[2], "all")]
                if some:
                    expected.add((grain, bucket, segment, len({r[0] for r in here}), len({r[1] for r in some}),
                                  sum(r[3] for r in some), round(sum(r[4] for r in some), 2)))
    assert set(map(tuple, got.collect())) == expected


def test_dashboard_covers_exactly_the_published_months(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    status = {r["period"] for r in jobs.month_close_status(spark, folder).where("published").collect()}
    months = jobs.build_dashboard_summary(spark, folder).where("grain = 'month'")
    assert {r["bucket"] for r in months.collect()} == status


def test_colocated_join_equals_the_join_without_a_shuffle(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    joined = jobs.join_colocated_products(spark, folder)
    assert sorted(joined.collect()) == sorted(jobs.reconcile_products(spark, folder).collect())
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
