"""The hand-made month, worked out by hand, and one failing case per gate."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cuvee.operators import checks
from cuvee.operators.segmentation import segment, zscore
from cuvee.plans.monthly import MonthlyClose
from tests.conftest import handmade_exports, web_row


def failed(plan: MonthlyClose) -> set[tuple[str, str]]:
    return {(r["check"], r["subject"]) for r in plan.gate_failures().collect()}


def test_stage_sizes(spark):
    plan = MonthlyClose(handmade_exports(spark))
    assert plan.clean_erp.count() == 7
    assert plan.clean_link.count() == 7
    assert plan.clean_link_strict.count() == 6
    assert plan.clean_web.count() == 6
    assert plan.joined.count() == 6


def test_first_complete_row_wins(spark):
    plan = MonthlyClose(handmade_exports(spark))
    prices = {r["product_id"]: r["price"] for r in plan.clean_erp.collect()}
    assert prices[1] == 10.0   # the incomplete first copy does not hide the next
    assert prices[2] == 10.0   # the conflicting second copy loses
    web = {r["sku"]: r for r in plan.clean_web.collect()}
    assert web["101"]["post_type"] == "product"
    assert web["101"]["post_title"] == 'Rosé "A", 75cl'


def test_revenue_zscore_and_segments(spark):
    plan = MonthlyClose(handmade_exports(spark))
    rows = {r["product_id"]: r for r in plan.segmented.collect()}
    assert {p: r["ca_produit"] for p, r in rows.items()} == {1: 30.0, 2: 0.0, 3: 10.0, 4: 20.0, 5: 40.0, 6: 70.0}
    totals = plan.monthly_totals.collect()
    assert totals[0]["chiffre_affaires_total"] == 170.0
    assert rows[6]["z_score"] == pytest.approx(50 / math.sqrt(600))
    assert rows[6]["segment"] == "premium"
    for p in range(1, 6):
        assert rows[p]["z_score"] == pytest.approx(-10 / math.sqrt(600))
        assert rows[p]["segment"] == "ordinary"
    fig = plan.monthly_figures.collect()[0]
    assert (fig["joined_rows"], fig["premium_count"], fig["ordinary_count"]) == (6, 1, 5)
    assert fig["mean_price"] == pytest.approx(20.0)
    assert fig["sd_price"] == pytest.approx(math.sqrt(600))


def test_all_gates_pass(spark):
    plan = MonthlyClose(handmade_exports(spark, expected=[("2024-01", 6, 170.0, 1)]))
    assert failed(plan) == set()


def test_shared_web_id_fails_row_count_and_fanout(spark):
    exports = handmade_exports(spark, link_changes={7: (101, 7, 7, "101")})
    plan = MonthlyClose(exports)
    assert plan.joined.count() == 7
    assert {("join_row_count", "joined"), ("no_fanout", "joined.sku")} <= failed(plan)
    strict = MonthlyClose(exports, strict_links=True)
    assert {r["product_id"] for r in strict.clean_link.where(F.col("id_web") == "101").collect()} == {1}
    assert failed(strict) == set()


def test_lost_link_fails_row_count(spark):
    plan = MonthlyClose(handmade_exports(spark, link_changes={3: None}))
    assert plan.joined.count() == 5
    assert failed(plan) == {("join_row_count", "joined")}


def test_lost_and_doubled_rows_cancel_out(spark):
    plan = MonthlyClose(handmade_exports(spark, link_changes={3: None, 7: (101, 7, 7, "101")}))
    assert ("join_row_count", "joined") not in failed(plan)
    assert ("no_fanout", "joined.sku") in failed(plan)


def test_null_units_survive_cleaning_and_fail_not_null(spark):
    plan = MonthlyClose(handmade_exports(spark, web_changes={4: web_row(102, 4, "103", "product", "C", None)}))
    assert plan.clean_web.count() == 6
    assert {("not_null", "web.total_sales"), ("not_null", "joined.total_sales")} <= failed(plan)


def test_negative_price_fails_non_negative(spark):
    plan = MonthlyClose(handmade_exports(spark, erp_changes={5: (100, 5, 3, 1, -10.0, 1, "instock")}))
    assert ("non_negative", "ca_produit") in failed(plan)


def test_expected_total_off_fails_and_null_skips(spark):
    plan = MonthlyClose(handmade_exports(spark, expected=[("2024-01", None, 171.0, None)]))
    assert failed(plan) == {("expected", "total_revenue")}
    plan = MonthlyClose(handmade_exports(spark, expected=[("2024-01", None, None, None)]))
    assert plan.check_expected_figures().count() == 0


def test_equal_prices_fail_spread(spark):
    plan = MonthlyClose(handmade_exports(spark, erp_changes={8: (100, 8, 6, 1, 10.0, 1, "instock")}))
    assert ("spread", "price") in failed(plan)
    assert ("partition", "segments") in failed(plan)
    assert plan.segmented.where(F.col("segment").isNotNull()).count() == 0


def test_missing_file_fails_drop(spark):
    exports = handmade_exports(spark)
    exports = type(exports)(exports.files.where(F.col("kind") != "link"), exports.erp, exports.link,
                            exports.web, exports.expected)
    plan = MonthlyClose(exports)
    assert ("drop_complete", "files") in failed(plan)
    assert plan.monthly_totals.count() == 0


def test_segment_membership_catches_a_moved_product(spark):
    plan = MonthlyClose(handmade_exports(spark))
    seg = plan.segmented
    premium = seg.where(F.col("product_id") == -1)
    ordinary = seg
    rows = {r["subject"]: r for r in checks.check_segment_membership(plan.revenue, premium, ordinary).collect()}
    assert rows["ordinary"]["observed"] == 1.0 and not rows["ordinary"]["passed"]
    part = checks.check_partition(plan.revenue, premium, ordinary).collect()[0]
    assert part["passed"]
    short = checks.check_partition(plan.revenue, premium, ordinary.where(F.col("product_id") != 1)).collect()[0]
    assert not short["passed"]


def test_formula_tolerance(spark):
    rev = MonthlyClose(handmade_exports(spark)).revenue
    off = rev.withColumn("ca_produit", F.when(F.col("product_id") == 1, F.col("ca_produit") + 0.02)
                         .otherwise(F.col("ca_produit")))
    assert checks.check_formula(off).collect()[0]["observed"] == 1.0
    near = rev.withColumn("ca_produit", F.when(F.col("product_id") == 1, F.col("ca_produit") + 0.005)
                          .otherwise(F.col("ca_produit")))
    assert checks.check_formula(near).collect()[0]["passed"]


def test_null_keys_count_as_one_value(spark):
    df = spark.createDataFrame([("2024-01", 1), ("2024-01", None), ("2024-01", None)], "period string, k long")
    assert checks.check_unique(df, "k", "t.k").collect()[0]["observed"] == 1.0


@pytest.mark.parametrize("order", [
    [12, 11, 10, 10, 10, 10, 9, 9, 9],
    [9, 9, 9, 10, 10, 10, 10, 11, 12],
    [10, 9, 12, 10, 9, 11, 10, 9, 10],
])
def test_z_of_exactly_two_is_ordinary(spark, order):
    df = spark.createDataFrame([("2024-01", i, float(p)) for i, p in enumerate(order)],
                               "period string, product_id long, price double").repartition(3)
    rows = segment(zscore(df)).collect()
    top = [r for r in rows if r["price"] == 12.0][0]
    assert top["z_score"] == pytest.approx(2.0)
    assert top["segment"] == "ordinary"
