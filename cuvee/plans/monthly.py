"""The monthly close as one lazy plan over any number of months.

``MonthlyClose`` wires the stages together: rows get their month, the three
exports are cleaned, joined through the link sheet, priced, scored and
segmented.  Every stage is a DataFrame keyed by ``period``, so one plan closes
one month or two years of them; nothing runs until a gate or a sink asks.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.operators import checks, cleaning, reconcile, revenue, segmentation
from cuvee.schemas import CHECK_SCHEMA, ERP_REQUIRED, PERIOD
from cuvee.session import stage_table
from cuvee.sources.exports import Exports, complete_periods, read_exports, with_period

BY = (PERIOD,)


class MonthlyClose:
    """All stages of the monthly reconciliation, per month."""

    def __init__(self, exports: Exports, strict_links: bool = False, stage_joined: bool = False):
        self.exports = exports
        self.strict_links = strict_links
        self.stage_joined = stage_joined

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str, **kwargs) -> MonthlyClose:
        return cls(read_exports(spark, data_dir), **kwargs)

    @property
    def spark(self) -> SparkSession:
        return self.exports.files.sparkSession

    # Landed rows with their month.
    @cached_property
    def files(self) -> DataFrame:
        return self.exports.files

    @cached_property
    def erp_rows(self) -> DataFrame:
        return with_period(self.exports.erp, self.files)

    @cached_property
    def link_rows(self) -> DataFrame:
        return with_period(self.exports.link, self.files)

    @cached_property
    def web_rows(self) -> DataFrame:
        return with_period(self.exports.web, self.files)

    @cached_property
    def complete_periods(self) -> DataFrame:
        """Months with an erp, a link and a web file."""
        return complete_periods(self.files)

    @cached_property
    def periods(self) -> DataFrame:
        """Every month named in the manifest."""
        return self.files.select(PERIOD).distinct()

    # Cleaning.
    @cached_property
    def clean_erp(self) -> DataFrame:
        return cleaning.clean_erp(self.erp_rows)

    @cached_property
    def clean_link(self) -> DataFrame:
        if self.strict_links:
            return cleaning.clean_links_strict(self.link_rows)
        return cleaning.clean_links(self.link_rows)

    @cached_property
    def clean_link_strict(self) -> DataFrame:
        return cleaning.clean_links_strict(self.link_rows)

    @cached_property
    def clean_web(self) -> DataFrame:
        return cleaning.clean_web(self.web_rows)

    # Join, revenue, z-score, segments.
    @cached_property
    def joined(self) -> DataFrame:
        """The joined table; with ``stage_joined`` it is written once as Parquet.

        Revenue rows and their per-month statistics both read the joined
        table; staging it (narrow: eight columns) keeps the exports, above all
        the wide web export, from being scanned and shuffled twice.
        """
        joined = reconcile.bridge_join(self.clean_erp, self.clean_link, self.clean_web)
        return stage_table(joined, "joined") if self.stage_joined else joined

    @cached_property
    def revenue(self) -> DataFrame:
        return revenue.product_revenue(self.joined)

    @cached_property
    def price_stats(self) -> DataFrame:
        return segmentation.price_stats(self.revenue)

    @cached_property
    def scored(self) -> DataFrame:
        return segmentation.zscore(self.revenue)

    @cached_property
    def segmented(self) -> DataFrame:
        return segmentation.segment(self.scored)

    @cached_property
    def segment_summary(self) -> DataFrame:
        return segmentation.segment_summary(self.segmented)

    @cached_property
    def monthly_totals(self) -> DataFrame:
        """Total revenue of every complete month, 0 when nothing joined."""
        totals = revenue.total_revenue(self.revenue)
        return (
            self.complete_periods.join(totals, PERIOD, "left")
            .select(PERIOD, F.coalesce("chiffre_affaires_total", F.lit(0.0)).alias("chiffre_affaires_total"))
        )

    @cached_property
    def monthly_figures(self) -> DataFrame:
        """Joined rows, total revenue, segment sizes, mean and deviation per month."""
        per_month = self.segmented.groupBy(PERIOD).agg(
            F.count(F.lit(1)).alias("joined_rows"),
            revenue.money_sum("ca_produit").alias("total_revenue"),
            F.count_if(F.col("segment") == segmentation.PREMIUM).alias("premium_count"),
            F.count_if(F.col("segment") == segmentation.ORDINARY).alias("ordinary_count"),
            F.count("price").alias("_n"),
            F.avg("price").alias("_mean"),
            F.stddev_samp("price").alias("_sd"),
            F.min("price").alias("_min"),
            F.max("price").alias("_max"),
        )
        defined = (F.col("_n") >= 2) & (F.col("_min") < F.col("_max"))
        return self.complete_periods.join(per_month, PERIOD, "left").select(
            PERIOD,
            F.coalesce("joined_rows", F.lit(0)).cast("long").alias("joined_rows"),
            F.coalesce("total_revenue", F.lit(0.0)).alias("total_revenue"),
            F.coalesce("premium_count", F.lit(0)).cast("long").alias("premium_count"),
            F.coalesce("ordinary_count", F.lit(0)).cast("long").alias("ordinary_count"),
            F.when(defined, F.col("_mean")).alias("mean_price"),
            F.when(defined, F.col("_sd")).alias("sd_price"),
        )

    # Gates.
    @cached_property
    def premium(self) -> DataFrame:
        return segmentation.split_segments(self.segmented)[0]

    @cached_property
    def ordinary(self) -> DataFrame:
        return segmentation.split_segments(self.segmented)[1]

    def check_clean_keys_unique(self) -> DataFrame:
        return checks.union_all([
            checks.check_unique(self.clean_erp, "product_id", "erp.product_id"),
            checks.check_unique(self.clean_link, "product_id", "link.product_id"),
            checks.check_unique(self.clean_web, "sku", "web.sku"),
        ])

    def check_required_not_null(self) -> DataFrame:
        return checks.union_all([
            checks.check_not_null(self.clean_erp, list(ERP_REQUIRED), "erp"),
            checks.check_not_null(self.clean_link, ["product_id"], "link"),
            checks.check_not_null(self.clean_web, ["sku", "total_sales"], "web"),
            checks.check_not_null(self.joined, ["product_id", "sku", "price", "total_sales"], "joined"),
        ])

    def check_join_row_count(self) -> DataFrame:
        return checks.check_join_row_count(self.joined, self.clean_web)

    def check_join_no_fanout(self) -> DataFrame:
        return checks.check_no_fanout(self.joined, "sku")

    def check_revenue_formula(self) -> DataFrame:
        return checks.check_formula(self.revenue)

    def check_revenue_non_negative(self) -> DataFrame:
        return checks.check_non_negative(self.revenue)

    def check_expected_figures(self) -> DataFrame:
        expected = self.exports.expected
        if expected is None:
            return self.spark.createDataFrame([], CHECK_SCHEMA)
        return checks.check_expected(checks.observed_figures(self.segmented), expected)

    def check_segment_membership(self) -> DataFrame:
        return checks.check_segment_membership(self.revenue, self.premium, self.ordinary)

    def check_segment_partition(self) -> DataFrame:
        return checks.check_partition(self.revenue, self.premium, self.ordinary)

    def check_price_spread(self) -> DataFrame:
        return checks.check_spread(self.revenue, self.complete_periods)

    def check_drop_complete(self) -> DataFrame:
        return checks.check_drop_complete(self.files)

    def check_stage_row_counts(self) -> DataFrame:
        stages = {
            "clean_erp": self.clean_erp, "clean_link": self.clean_link, "clean_web": self.clean_web,
            "joined": self.joined, "premium": self.premium, "ordinary": self.ordinary,
        }
        return checks.check_row_counts(stages, self.complete_periods)

    def blocking_checks(self) -> DataFrame:
        """Every blocking check of every month, passed or not (fused passes)."""
        return checks.monthly_gates(
            self.files, self.clean_erp, self.clean_link, self.clean_web, self.segmented,
            self.complete_periods, self.exports.expected, ERP_REQUIRED)

    def blocking_checks_one_by_one(self) -> DataFrame:
        """The same rows as ``blocking_checks``, each check computed on its own."""
        return checks.union_all([
            self.check_drop_complete(),
            self.check_clean_keys_unique(),
            self.check_required_not_null(),
            self.check_join_row_count(),
            self.check_join_no_fanout(),
            self.check_revenue_formula(),
            self.check_revenue_non_negative(),
            self.check_expected_figures(),
            self.check_segment_membership(),
            self.check_segment_partition(),
            self.check_price_spread(),
        ])

    def gate_failures(self) -> DataFrame:
        """The failed blocking checks: the months listed here are not published."""
        return checks.failures(self.blocking_checks())

    def published(self) -> DataFrame:
        """The segmented rows of the months that a close publishes."""
        passing = self.complete_periods.join(self.gate_failures().select(PERIOD), PERIOD, "left_anti")
        return self.segmented.join(F.broadcast(passing), PERIOD, "left_semi")

    def with_stages(self, **stages: DataFrame) -> MonthlyClose:
        """A copy whose named stages (e.g. checkpointed clean tables) are given.

        Later stages are derived from the given ones, so a plan can resume from
        materialized data instead of recomputing it from the raw exports.
        """
        other = MonthlyClose(self.exports, strict_links=self.strict_links, stage_joined=self.stage_joined)
        for name, df in stages.items():
            if not isinstance(getattr(type(self), name, None), cached_property):
                raise ValueError(f"unknown stage: {name}")
            other.__dict__[name] = df
        return other

    def close_status(self) -> DataFrame:
        """Per month: landed kinds, failed blocking checks, and whether it is published.

        A month is published when its drop is complete and none of its
        blocking checks failed, which is what a close of that month writes.
        """
        kinds = self.files.groupBy(PERIOD).agg(
            F.count_distinct(F.when(F.col("kind").isin("erp", "link", "web"), F.col("kind")))
            .cast("long").alias("kinds_landed"),
            F.count(F.lit(1)).cast("long").alias("files_landed"))
        failed = self.gate_failures().groupBy(PERIOD).agg(
            F.count(F.lit(1)).cast("long").alias("failed_checks"))
        rows = self.segmented.groupBy(PERIOD).agg(F.count(F.lit(1)).cast("long").alias("joined_rows"))
        out = kinds.join(failed, PERIOD, "left").join(rows, PERIOD, "left")
        failed_checks = F.coalesce("failed_checks", F.lit(0)).cast("long")
        return out.select(
            PERIOD, "files_landed", "kinds_landed",
            F.coalesce("joined_rows", F.lit(0)).cast("long").alias("joined_rows"),
            failed_checks.alias("failed_checks"),
            ((F.col("kinds_landed") == 3) & (failed_checks == 0)).alias("published"))
