"""Operators against brute-force versions on small rows, and plan properties."""

from __future__ import annotations

import os
import random

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from cuvee.operators import analytics
from cuvee.operators.checks import check_segment_membership
from cuvee.operators.cleaning import clean_erp
from cuvee.operators.clusters import link_components
from cuvee.operators.dedup import first_per_key
from cuvee.operators.forecast import forecast_backtest, units_forecast
from cuvee.operators.ordering import positions
from cuvee.operators.segmentation import pooled_month_stats, premium_with_history, zscore
from cuvee.plans.close import CloseOutputs, close_months
from cuvee.plans.monthly import MonthlyClose
from cuvee.sources.exports import read_exports


def test_positions_split_a_hot_group(spark):
    # One group holds most rows so that it spans several range partitions.
    rows = [("hot", i) for i in range(500)] + [(f"g{i % 7}", i) for i in range(60)] + [(None, i) for i in range(5)]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "g string, v long")
    got = {(r["g"], r["v"]): r["position"]
           for r in positions(df, ["g"], [F.desc("v")], num_partitions=6).collect()}
    pdf = pd.DataFrame(rows, columns=["g", "v"]).fillna({"g": "<null>"})
    pdf["position"] = pdf.groupby("g")["v"].rank(ascending=False, method="first").astype(int)
    want = {(None if g == "<null>" else g, v): p for g, v, p in pdf.itertuples(index=False)}
    assert got == want


def _union_find(edges: list[tuple[int, str]]) -> dict[int, int]:
    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for p, w in edges:
        a, b = find(("p", p)), find(("w", w))
        if a != b:
            parent[a] = b
    members: dict = {}
    for p, _ in edges:
        members.setdefault(find(("p", p)), set()).add(p)
    return {p: min(members[find(("p", p))]) for p, _ in edges}


def test_link_components_match_union_find(spark):
    rng = random.Random(7)
    edges = [(i, f"w{i}") for i in range(1, 40)]
    edges += [(i, f"w{i + 1}") for i in range(10, 25)]          # a long chain
    edges += [(rng.randint(1, 60), f"w{rng.randint(1, 80)}") for _ in range(30)]
    rows = [(p, w) for p, w in edges] + [(99, None), (None, "w1")]
    df = spark.createDataFrame(rows, "product_id long, id_web string")
    got = {r["product_id"]: r for r in link_components(df).collect()}
    want = _union_find(edges)
    assert {p: r["cluster_id"] for p, r in got.items()} == want
    sizes = pd.Series(want).value_counts()
    assert all(r["cluster_products"] == sizes[r["cluster_id"]] for r in got.values())
    assert 99 not in got


def test_forecast_recovers_a_linear_trend(spark):
    rows = [("2024-%02d" % m, 1, 10 + 2 * m) for m in range(1, 7)] + [("2024-03", 2, 5)]
    df = spark.createDataFrame(rows, "period string, product_id long, total_sales long")
    got = {r["product_id"]: r for r in units_forecast(df).collect()}
    assert got[1]["forecast_period"] == "2024-07"
    assert got[1]["trend_per_month"] == pytest.approx(2.0)
    mean = sum(10 + 2 * m for m in range(1, 7)) / 6
    assert got[1]["forecast_units"] == pytest.approx(mean + 0.5 * (24 - mean))
    assert got[2]["method"] == "mean" and got[2]["forecast_units"] == 5.0


def test_forecast_beats_zero_on_a_held_out_month(spark, data_root):
    revenue = MonthlyClose.from_dir(spark, os.path.join(data_root, "sf0.01")).revenue
    held_out = "2024-11"
    forecast = units_forecast(revenue.where(F.col("period") < held_out), until="2024-10")
    actual = revenue.where((F.col("period") == held_out) & F.col("total_sales").isNotNull())
    joined = forecast.join(actual.select("product_id", "total_sales"), "product_id").toPandas()
    assert len(joined) > 20
    model_mae = (joined["forecast_units"] - joined["total_sales"]).abs().mean()
    zero_mae = joined["total_sales"].abs().mean()
    assert model_mae < zero_mae


def test_pooled_stats_match_brute_force(spark, data_root):
    segmented = MonthlyClose.from_dir(spark, os.path.join(data_root, "sf0.001")).segmented
    got = {r["period"]: r for r in pooled_month_stats(segmented, 3).collect()}
    pdf = segmented.select("period", "price").toPandas()
    months = sorted(pdf["period"].unique())
    for m in months:
        y, mo = int(m[:4]), int(m[5:])
        window = {f"{y + (mo - k - 1) // 12:04d}-{(mo - k - 1) % 12 + 1:02d}" for k in range(3)}
        prices = pdf[pdf["period"].isin(window)]["price"]
        assert got[m]["history_rows"] == len(prices)
        assert got[m]["smoothed_mean"] == pytest.approx(prices.mean())
        assert got[m]["smoothed_sd"] == pytest.approx(prices.std(ddof=1))
    labelled = premium_with_history(segmented).where(F.col("smoothed_segment").isNull()).count()
    assert labelled == 0


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(1, 5), st.integers(0, 9)), min_size=1, max_size=40))
def test_first_per_key_is_the_earliest_row(spark, rows):
    data = [(k, pos, v) for pos, (k, _, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k long, pos long, v long").repartition(3)
    got = {r["k"]: (r["pos"], r["v"]) for r in first_per_key(df, ["k"], ["pos"]).collect()}
    want = {}
    for k, pos, v in data:
        want.setdefault(k, (pos, v))
    assert got == want


def test_cleaning_is_idempotent_and_order_free(spark, data_root):
    exports = read_exports(spark, os.path.join(data_root, "odd"))
    plan = MonthlyClose(exports)
    once = plan.clean_erp
    twice = clean_erp(once)
    assert sorted(once.collect()) == sorted(twice.collect())
    shuffled = MonthlyClose(type(exports)(exports.files, exports.erp.repartition(7, "src_row"),
                                          exports.link, exports.web, exports.expected))
    assert sorted(shuffled.clean_erp.collect()) == sorted(once.collect())


def _product(row):
    return row["product_id"]


def _rounded_z(row) -> dict:
    return row.asDict() | {"z_score": round(row["z_score"], 9)}


def _norm(rows) -> list[tuple]:
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows)


def test_one_month_alone_equals_all_months(spark, data_root):
    exports = read_exports(spark, os.path.join(data_root, "sf0.001"))
    everything = MonthlyClose(exports).segmented.where(F.col("period") == "2024-03")
    alone = MonthlyClose(exports.restrict_to_periods(["2024-03"])).segmented
    a = sorted(everything.collect(), key=_product)
    b = sorted(alone.collect(), key=_product)
    assert [_rounded_z(r) for r in a] == [_rounded_z(r) for r in b]


def test_segments_are_disjoint_and_complete(spark, data_root):
    seg = MonthlyClose.from_dir(spark, os.path.join(data_root, "sf0.01")).segmented
    counts = seg.groupBy("period").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("segment") == "premium").alias("p"),
        F.count_if(F.col("segment") == "ordinary").alias("o")).collect()
    assert all(r["p"] + r["o"] == r["n"] for r in counts)


def test_fused_gates_equal_individual_checks(spark, data_root):
    plan = MonthlyClose.from_dir(spark, os.path.join(data_root, "odd"))
    assert _norm(plan.blocking_checks().collect()) == _norm(plan.blocking_checks_one_by_one().collect())


def test_membership_check_counts_prices_before_joining(spark):
    # A popular price: many products, one row of the join.
    rows = [("2024-01", i, 10.0) for i in range(200)] + [("2024-01", 500, 900.0)]
    revenue = spark.createDataFrame(rows, "period string, product_id long, price double")
    premium, ordinary = revenue.where("price < 100"), revenue.where("price > 100")
    found = check_segment_membership(revenue, premium, ordinary)
    plan = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    join = max(i for i, line in enumerate(plan) if "Join LeftOuter" in line and "_rp" in line)
    assert any("Aggregate" in line and "AS _n#" in line and "_rp" in line for line in plan[join:])
    assert {r["subject"]: r["observed"] for r in found.collect()} == {"premium": 200.0, "ordinary": 1.0}


def test_no_python_udf_and_keyed_windows_in_core_plans(spark, data_root):
    plan = MonthlyClose.from_dir(spark, os.path.join(data_root, "sf0.001"))
    text = plan.segmented._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "WindowGroupLimit" in text
    for line in text.splitlines():
        if "Window [" in line or line.strip().startswith("Window"):
            assert "windowspecdefinition(period" in line or "[period" in line


def test_backtest_matches_refitting_each_month(spark, data_root):
    revenue = MonthlyClose.from_dir(spark, os.path.join(data_root, "sf0.001")).revenue
    got = {r["period"]: r for r in forecast_backtest(revenue).collect()}
    month = "2024-06"
    fitted = units_forecast(revenue.where(F.col("period") < month), until="2024-05")
    actual = revenue.where((F.col("period") == month) & F.col("total_sales").isNotNull())
    pdf = fitted.join(actual.select("product_id", "total_sales"), "product_id").toPandas()
    assert got[month]["products"] == len(pdf)
    assert got[month]["mae"] == pytest.approx((pdf["forecast_units"] - pdf["total_sales"]).abs().mean())


def test_whole_table_zscore_without_grouping(spark):
    df = spark.createDataFrame([(i, float(p)) for i, p in enumerate([10, 10, 10, 10, 10, 70])],
                               "product_id long, price double")
    plan = zscore(df, by=())
    assert "CartesianProduct" not in plan._jdf.queryExecution().executedPlan().toString()
    z = {r["product_id"]: r["z_score"] for r in plan.collect()}
    assert z[5] == pytest.approx(50 / 600 ** 0.5)


def test_long_chain_is_one_cluster(spark):
    n = 64
    rows = [(i, f"w{i}") for i in range(n)] + [(i + 1, f"w{i}") for i in range(n - 1)]
    df = spark.createDataFrame(rows, "product_id long, id_web string")
    got = link_components(df).collect()
    assert {r["cluster_id"] for r in got} == {0}
    assert all(r["cluster_products"] == n and r["cluster_web_ids"] == n for r in got)


def test_gate_report_months_are_exactly_the_unpublished_ones(spark, data_root, scratch):
    exports = read_exports(spark, os.path.join(data_root, "sf0.01"))
    failed = {r["period"] for r in MonthlyClose(exports).gate_failures().select("period").distinct().collect()}
    result = close_months(exports, CloseOutputs(f"{scratch}/close"))
    months = {r["period"] for r in exports.files.select("period").distinct().collect()}
    assert set(result.published_months) == months - failed
    assert set(result.failed_months) == failed
    published = {r["period"] for r in result.rows.select("period").distinct().collect()}
    assert published == set(result.published_months)


def test_approx_distinct_skus_within_two_percent(spark, data_root):
    plan = MonthlyClose.from_dir(spark, os.path.join(data_root, "sf0.1"))
    got = {r["period"]: r for r in analytics.approx_distinct_skus(plan.web_rows).collect()}
    exact = (plan.web_rows.where(F.col("sku").isNotNull()).groupBy("period").agg(
        F.count_distinct("sku").alias("all"),
        F.count_distinct(F.when(F.col("post_type") == "product", F.col("sku"))).alias("product")).collect())
    assert len(exact) == len(got)
    for r in exact:
        assert abs(got[r["period"]]["approx_skus"] - r["all"]) <= 0.02 * r["all"]
        assert abs(got[r["period"]]["approx_product_skus"] - r["product"]) <= 0.02 * max(r["product"], 1)


def test_approx_quantiles_rank_within_one_percent(spark, data_root):
    revenue = MonthlyClose.from_dir(spark, os.path.join(data_root, "sf0.1")).revenue
    got = {r["period"]: r for r in analytics.approx_price_quantiles(revenue).collect()}
    prices = revenue.select("period", "price").toPandas()
    for period, group in prices.groupby("period"):
        values = group["price"].to_numpy()
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[period][col]
            assert v in set(values)
            rank = (values <= v).sum()
            assert abs(rank - q * n) <= 0.01 * n + 1


def test_close_rows_are_the_segmented_rows_of_published_months(spark, data_root, scratch):
    exports = read_exports(spark, os.path.join(data_root, "sf0.001"))
    result = close_months(exports, CloseOutputs(f"{scratch}/close"))
    expected = MonthlyClose(exports).segmented.where(F.col("period").isin(result.published_months))
    assert sorted(map(_rounded_z, result.rows.collect()), key=repr) == \
        sorted(map(_rounded_z, expected.collect()), key=repr)


def test_close_status_agrees_with_the_close(spark, data_root, scratch):
    exports = read_exports(spark, os.path.join(data_root, "sf0.001"))
    status = {r["period"]: r for r in MonthlyClose(exports).close_status().collect()}
    result = close_months(exports, CloseOutputs(f"{scratch}/close"))
    assert {p for p, r in status.items() if r["published"]} == set(result.published_months)
    assert all(r["failed_checks"] > 0 for p, r in status.items() if p in result.failed_months)
    written = {r["period"]: r["published"] for r in spark.read.parquet(f"{scratch}/close/status").collect()}
    assert written == {p: r["published"] for p, r in status.items()}


def test_backtest_beats_carrying_last_month_forward(spark, data_root):
    revenue = MonthlyClose.from_dir(spark, os.path.join(data_root, "sf0.1")).revenue
    scored = forecast_backtest(revenue)
    months = [r["period"] for r in scored.select("period").collect()]
    trend_mae = scored.agg(F.sum(F.col("mae") * F.col("products")) / F.sum("products")).collect()[0][0]
    series = revenue.where(F.col("total_sales").isNotNull()).select(
        "product_id", "period", F.col("total_sales").cast("double").alias("u"))
    earlier = Window.partitionBy("product_id").orderBy("period")
    naive = (series.withColumn("last", F.lag("u").over(earlier))
             .where(F.col("period").isin(months) & F.col("last").isNotNull())
             .agg(F.avg(F.abs(F.col("last") - F.col("u")))).collect()[0][0])
    assert trend_mae < naive
