"""Ready-to-run jobs: each takes a session and the folder of landed exports.

Every job reads the whole tables (``export_files``, ``erp_export``,
``link_export``, ``web_export`` and, where needed, ``expected_figures``) and
returns a DataFrame.  Only bounded results ever reach the driver (the list of
months, failed checks).  Jobs that also write files do so under the session's
shared work folder (see ``cuvee.session.work_dir``).
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.operators import (
    analytics,
    checks,
    clusters,
    forecast,
    history,
    link_repair,
    profiles,
    quarantine,
    reconcile,
    restatement,
    segmentation,
)
from cuvee.operators.checks import GateFailure
from cuvee.operators.cleaning import blank_row
from cuvee.plans import colocated, landing, outputs, round_trip, store
from cuvee.plans.close import CloseOutputs, check_publication, close_month, close_months, latest_complete_month
from cuvee.plans.monthly import MonthlyClose
from cuvee.schemas import PERIOD, SOURCE_ORDER
from cuvee.session import run_together, stage_table, work_dir
from cuvee.sources.exports import read_exports
from cuvee.sources.months import path_exists, write_months, written_months
from cuvee.sources.tables import CatalogTarget

# Identifiers that look like numbers or dates but are text.
TEXT_KEYS = ("period", "sku", "id_web")


def _plan(spark: SparkSession, data_dir: str) -> MonthlyClose:
    return MonthlyClose.from_dir(spark, data_dir)


def _staged_plan(spark: SparkSession, data_dir: str) -> MonthlyClose:
    """A plan whose joined table is staged, for jobs that read it more than once."""
    return MonthlyClose.from_dir(spark, data_dir, stage_joined=True)


# Cleaning.

def clean_erp_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable ERP rows, one per month and product, first in source order."""
    return _plan(spark, data_dir).clean_erp.select(
        PERIOD, "product_id", "onsale_web", "price", "stock_quantity", "stock_status", *SOURCE_ORDER)


def clean_link_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link rows with a product, one per month and product; web ids as given."""
    return _plan(spark, data_dir).clean_link.select(PERIOD, "product_id", "id_web", *SOURCE_ORDER)


def clean_link_export_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-to-one links: no missing web id, one row per product and per web id."""
    return _plan(spark, data_dir).clean_link_strict.select(PERIOD, "product_id", "id_web", *SOURCE_ORDER)


def clean_web_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product rows with a sku, one per month and sku, all columns kept."""
    plan = _plan(spark, data_dir)
    web = plan.clean_web
    data = [c for c in plan.exports.web.columns if c not in SOURCE_ORDER and c != "sku"]
    return web.select(PERIOD, "sku", *SOURCE_ORDER, *data)


def drop_blank_web_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions of the web rows that carry at least one value."""
    web = read_exports(spark, data_dir).web
    return web.where(~blank_row()).select(*SOURCE_ORDER).distinct()


def rank_link_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products sharing a web id in a month, smallest product_id first."""
    return profiles.rank_link_candidates(_plan(spark, data_dir).link_rows)


def rejected_rows_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row that cleaning removes, with the first reason that applies.

    The rejected rows are also written, with all their original columns and
    the reason, to the job's quarantine folder (one table per export kind).
    """
    plan = _plan(spark, data_dir)
    dest = work_dir(spark, data_dir, "rejected_rows_by_reason")
    erp, link, web = run_together([
        lambda: stage_table(quarantine.rejected_erp(plan.erp_rows, plan.clean_erp), "rejected_erp"),
        lambda: stage_table(quarantine.rejected_links(plan.link_rows, plan.clean_link), "rejected_link"),
        lambda: stage_table(quarantine.rejected_web(plan.web_rows, plan.clean_web), "rejected_web"),
    ])
    rejected = {"erp": erp, "link": link, "web": web}
    raw = {"erp": plan.erp_rows, "link": plan.link_rows, "web": plan.web_rows}

    def write(kind: str):
        full = quarantine.quarantined_rows(raw[kind], rejected[kind].drop(PERIOD))
        return lambda: write_months(full, f"{dest}/{kind}")

    run_together([write(kind) for kind in rejected])
    return rejected["erp"].unionByName(rejected["link"]).unionByName(rejected["web"])


# Join, revenue, segments.

def reconcile_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The joined table: ERP price and stock with web units, per month."""
    return _plan(spark, data_dir).joined


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per joined product and month, rounded to cents."""
    return _plan(spark, data_dir).revenue


def price_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined products with the z-score of their price within the month."""
    return _staged_plan(spark, data_dir).scored


def premium_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined products labelled premium (z > 2) or ordinary."""
    return _staged_plan(spark, data_dir).segmented


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products, mean price, deviation and revenue per month and segment."""
    return _staged_plan(spark, data_dir).segment_summary


def monthly_revenue_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total revenue of every month that has all three exports."""
    return _plan(spark, data_dir).monthly_totals


def monthly_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined rows, total revenue, segment sizes and price statistics per month."""
    return _staged_plan(spark, data_dir).monthly_figures


def unmatched_web_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean web products that found no ERP product, and why."""
    plan = _plan(spark, data_dir)
    return reconcile.unmatched_web(plan.clean_web, plan.clean_link, plan.joined)


def unmatched_erp_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """ERP products meant for online sale missing from the join, and why."""
    plan = _plan(spark, data_dir)
    return reconcile.unmatched_erp(plan.clean_erp, plan.clean_link, plan.clean_web, plan.joined)


def reconciliation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows surviving each stage per month, from raw exports to the join."""
    plan = _plan(spark, data_dir)
    linked = plan.clean_erp.join(
        plan.clean_link.where(F.col("id_web").isNotNull()).select(PERIOD, "product_id"),
        [PERIOD, "product_id"], "left_semi")
    stages = {
        "raw_erp": profiles.raw_once(plan.erp_rows, []),
        "raw_link": profiles.raw_once(plan.link_rows, []),
        "raw_web": profiles.raw_once(plan.web_rows, []),
        "clean_erp": plan.clean_erp,
        "clean_link": plan.clean_link,
        "clean_web": plan.clean_web,
        "linked_erp": linked,
        "joined": plan.joined,
    }
    return profiles.reconciliation_funnel(plan.periods, stages)


# Gates.

def check_clean_keys_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """No key repeats within a month in the clean ERP, link and web tables."""
    return _plan(spark, data_dir).check_clean_keys_unique()


def check_required_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required columns of the clean and joined tables have no missing value."""
    return _staged_plan(spark, data_dir).check_required_not_null()


def check_join_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The joined table has as many rows as the clean web table, per month."""
    return _staged_plan(spark, data_dir).check_join_row_count()


def check_join_no_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """No sku appears on two joined rows of the same month."""
    return _plan(spark, data_dir).check_join_no_fanout()


def check_revenue_formula(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored revenue equals price times units within a cent on every row."""
    return _plan(spark, data_dir).check_revenue_formula()


def check_revenue_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """No product revenue is below zero."""
    return _plan(spark, data_dir).check_revenue_non_negative()


def check_expected_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined rows, total revenue and premium count match the expectations given."""
    return _staged_plan(spark, data_dir).check_expected_figures()


def check_segment_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed segments agree with z recomputed from the revenue table."""
    return _staged_plan(spark, data_dir).check_segment_membership()


def check_segment_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Premium plus ordinary sizes add up to the revenue table size."""
    return _staged_plan(spark, data_dir).check_segment_partition()


def check_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each complete month's joined prices have a defined, non-zero spread."""
    return _staged_plan(spark, data_dir).check_price_spread()


def check_stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stage of each complete month has at least one row."""
    return _staged_plan(spark, data_dir).check_stage_row_counts()


def check_drop_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month has landed an erp, a link and a web file."""
    return _plan(spark, data_dir).check_drop_complete()


def stage_gate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every failed blocking check of every month (reported, not raised)."""
    return _staged_plan(spark, data_dir).gate_failures()


# Profiles.

def duplicate_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows beyond the first per key, per month, export and key column."""
    plan = _plan(spark, data_dir)
    return profiles.duplicate_key_counts(plan.erp_rows, plan.link_rows, plan.web_rows)


def erp_conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """ERP products repeated within a month with different values."""
    return profiles.erp_conflicting_duplicates(_plan(spark, data_dir).erp_rows)


def web_conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web skus with several product rows in a month that disagree on units."""
    return profiles.web_conflicting_duplicates(_plan(spark, data_dir).web_rows)


def web_export_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, blank rows, row types, missing and repeated skus of each web export."""
    return profiles.web_export_profile(_plan(spark, data_dir).web_rows)


def erp_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values, unusable prices and repeated products of each ERP export."""
    return profiles.erp_quality_report(_plan(spark, data_dir).erp_rows)


def link_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and shared web ids of each link sheet."""
    return profiles.link_quality_report(_plan(spark, data_dir).link_rows)


def late_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that landed after their month's scheduled run."""
    return profiles.late_file_report(_plan(spark, data_dir).files)


# Monthly reports.

def top_revenue_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest-revenue products of each month."""
    return analytics.top_revenue(_staged_plan(spark, data_dir).revenue, 10)


def unsold_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined products that sold nothing in a month, with their stock."""
    return analytics.unsold(_plan(spark, data_dir).joined)


def stock_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products, units and revenue per month and ERP stock status."""
    return analytics.stock_status_summary(_plan(spark, data_dir).joined)


def stock_value_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """ERP stock value per month and stock status, at ERP prices."""
    return analytics.stock_value(_plan(spark, data_dir).clean_erp)


def _joined_with_web(plan: MonthlyClose) -> DataFrame:
    return reconcile.bridge_join(
        plan.clean_erp, plan.clean_link, plan.clean_web,
        web_extra=[("stock_status", "web_stock_status"), ("regular_price", "regular_price")])


def erp_web_stock_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined products whose ERP stock status disagrees with the web flag."""
    return analytics.stock_mismatch(_joined_with_web(_plan(spark, data_dir)))


def erp_web_price_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined products whose web list price differs from the ERP price."""
    return analytics.price_mismatch(_joined_with_web(_plan(spark, data_dir)))


def approx_distinct_skus_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct skus per month, for monitoring large exports."""
    return analytics.approx_distinct_skus(_plan(spark, data_dir).web_rows)


def approx_price_quantiles_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of joined prices per month."""
    return analytics.approx_price_quantiles(_staged_plan(spark, data_dir).revenue)


# Across months.

def price_changes_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """ERP price changes between the months in which a product appears."""
    return history.price_changes(_plan(spark, data_dir).clean_erp)


def sku_mapping_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose web id changed since the previous month they appeared."""
    return history.sku_mapping_changes(_plan(spark, data_dir).clean_link)


def revenue_trend_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's revenue against the previous calendar month."""
    return history.revenue_trend(_staged_plan(spark, data_dir).revenue)


def premium_membership_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products entering or leaving the premium list month over month."""
    return history.premium_membership_changes(_staged_plan(spark, data_dir).segmented)


def product_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last month, months present, units and revenue per product."""
    return history.product_lifecycle(_staged_plan(spark, data_dir).revenue)


def revenue_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's change in revenue by prices, units sold, new and lost products."""
    return history.revenue_change_drivers(_staged_plan(spark, data_dir).revenue)


def repair_link_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that their last known web id brings back, where a link sheet lacks it.

    Each month's completed link sheet is written to the job's ``link_sheets`` folder.
    """
    plan = _staged_plan(spark, data_dir)
    recovered = stage_table(
        link_repair.recovered_products(plan.clean_erp, plan.clean_link, plan.clean_web, plan.joined), "recovered")
    months = [r[PERIOD] for r in plan.periods.collect()]
    write_months(link_repair.completed_links(plan.clean_link, recovered),
                 f"{work_dir(spark, data_dir, 'repair_link_sheets')}/link_sheets", months)
    return recovered


def restate_scheduled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose revenue or segment changed through files landed after the month's run.

    Only months with a late file are computed.
    """
    exports = read_exports(spark, data_dir)
    late = F.col("arrived_at") > profiles.scheduled_run()
    months = [r[PERIOD] for r in exports.files.where(late).select(PERIOD).distinct().collect()]
    final = exports.restrict_to_periods(months)
    run = final.restrict_to_files(final.files.where(~late))
    views = [MonthlyClose(view, stage_joined=True).segmented for view in (run, final)]
    return restatement.compare_views(*views, names=("run", "final"), only_before="removed", only_after="added")


def compare_link_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose revenue or segment would change under one-to-one links."""
    plan = _plan(spark, data_dir)
    shared = {"clean_erp": stage_table(plan.clean_erp, "clean_erp"),
              "clean_web": stage_table(plan.clean_web.select(PERIOD, "sku", "post_title", "total_sales"), "clean_web")}
    views = [MonthlyClose(plan.exports, strict_links=strict, stage_joined=True).with_stages(**shared).segmented
             for strict in (False, True)]
    return restatement.compare_views(*views, names=("current", "strict"), only_before="lost", only_after="gained")


def find_exceptional_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each month's prices and units stray from those of all earlier months."""
    return history.exceptional_months(_staged_plan(spark, data_dir).revenue)


def _written_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def build_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's web id, name and price over time, written as a table."""
    joined = _staged_plan(spark, data_dir).joined
    latest = joined.agg(F.max(PERIOD)).first()[0]
    return _written_table(history.product_versions(joined, latest),
                          f"{work_dir(spark, data_dir, 'build_product_history')}/product_history")


def build_dashboard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales dashboard's summary of all published months, written as a table."""
    rows = stage_table(_staged_plan(spark, data_dir).published(), "published")
    return _written_table(analytics.dashboard_summary(rows),
                          f"{work_dir(spark, data_dir, 'build_dashboard_summary')}/dashboard_summary")


# Runs that write outputs.  Each writes under the session's work folder for
# this input folder, so reruns replace their own earlier outputs.

def _database(root: str) -> str:
    """A catalog database of the input folder that a job's output folder belongs to."""
    return "cuvee_" + re.sub(r"[^0-9a-zA-Z]", "_", root.rsplit("/", 2)[-2]).lower()


def _outputs(spark: SparkSession, data_dir: str, job: str) -> CloseOutputs:
    root = work_dir(spark, data_dir, job)
    return CloseOutputs(root, CatalogTarget(_database(root), f"{root}/published"))


def join_colocated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the clean tables in buckets by join key, and join them without a shuffle."""
    root = work_dir(spark, data_dir, "join_colocated_products")
    database = f"{_database(root)}_colocated"
    colocated.write_colocated(_plan(spark, data_dir), database, root,
                              int(spark.conf.get("spark.sql.shuffle.partitions")))
    return colocated.join_colocated(spark, database)


def close_all_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close every month in one job; rows of the months whose gates all pass."""
    return close_months(read_exports(spark, data_dir), _outputs(spark, data_dir, "close_all_months")).rows


def close_one_month(spark: SparkSession, data_dir: str, month: str | None = None) -> DataFrame:
    """Close one month (by default the latest complete one); raises on a failed gate."""
    exports = read_exports(spark, data_dir)
    month = month or latest_complete_month(exports)
    if month is None:
        raise GateFailure([{"period": None, "check": "drop_complete", "subject": "files",
                            "observed": 0.0, "expected": 3.0}])
    return close_month(exports, month, _outputs(spark, data_dir, "close_one_month")).rows


def publish_result_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three result tables of the published months; rows as stored."""
    outs = _outputs(spark, data_dir, "publish_result_tables")
    close_months(read_exports(spark, data_dir), outs)
    return store.published_rows(spark, outs.published)


def verify_published_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the published tables with the results they came from (never raises).

    Tables that are already loaded are compared as they stand; only where
    nothing has been published yet are they loaded first.
    """
    outs = _outputs(spark, data_dir, "publish_result_tables")
    exports = read_exports(spark, data_dir)
    if not path_exists(spark, outs.path("published")):
        return close_months(exports, outs).published_checks
    months = [r[PERIOD] for r in spark.read.schema("published boolean, period string")
              .parquet(outs.path("status")).where("published").collect()]
    rows = stage_table(_plan(spark, data_dir).segmented.where(F.col(PERIOD).isin(months)), "segmented")
    return check_publication(rows, months, outs, exports.expected)


def write_segment_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each month's sorted premium and ordinary extracts; the lines as read back."""
    plan = _staged_plan(spark, data_dir)
    dest = work_dir(spark, data_dir, "write_segment_extracts")
    lines = stage_table(outputs.number_extract_lines(plan.segmented), "lines")
    outputs.write_segment_extracts(lines, dest, written_months(spark, dest))
    written = outputs.read_segment_extracts(spark, dest)
    return written.join(lines.select(PERIOD, "segment", "product_id", "line"),
                        [PERIOD, "segment", "product_id"]).select(
        PERIOD, "segment", "line", *outputs.EXTRACT_COLUMNS)


def write_report_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one revenue workbook per month; detail rows and total as read back."""
    plan = _staged_plan(spark, data_dir)
    dest = work_dir(spark, data_dir, "write_report_workbooks")
    written = outputs.write_report_workbooks(plan.revenue, dest).collect()
    return outputs.read_report_workbooks(spark, dest, [r[PERIOD] for r in written])


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean tables as CSV, read them back typed and inferred, count differences."""
    dest = work_dir(spark, data_dir, "csv_round_trip")
    tables = {
        "clean_erp_export": clean_erp_export(spark, data_dir),
        "clean_link_export": clean_link_export(spark, data_dir),
        "clean_web_export": clean_web_export(spark, data_dir),
    }
    return checks.union_all([
        round_trip.csv_round_trip(name, stage_table(df, name), f"{dest}/{name}", text_columns=TEXT_KEYS)
        for name, df in tables.items()
    ])


def land_raw_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land complete months' exports in the raw layer; raw rows per landed file."""
    exports = read_exports(spark, data_dir)
    return landing.land_exports(exports, work_dir(spark, data_dir, "land_raw_exports"))


# Models.

def link_mapping_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products and web ids tied together by the link sheets of all months."""
    return clusters.link_components(_plan(spark, data_dir).clean_link)


def units_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's units per reconciled product, from its monthly history."""
    return forecast.units_forecast(_staged_plan(spark, data_dir).revenue)


def premium_threshold_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Premium segmentation against prices pooled over the month and the two before."""
    return segmentation.premium_with_history(_staged_plan(spark, data_dir).segmented)


def units_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, the forecast's error on that month when fitted on the months before."""
    return forecast.forecast_backtest(_staged_plan(spark, data_dir).revenue)


def month_close_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: files landed, kinds present, joined rows, failed checks, published or not."""
    return _staged_plan(spark, data_dir).close_status()
