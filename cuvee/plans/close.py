"""Closing months: gates first, then every output of the months that pass.

The order is what keeps bad figures out of the outputs: the clean tables and
the segmented table are checkpointed once, every blocking gate of every month
runs on those materialized stages, the full gate table is written, and only
then are extracts, reports, clean tables and published tables written, for
the months whose gates all passed.  Month-partitioned outputs use dynamic
partition overwrite, so rerunning a month replaces its outputs and leaves
other months alone.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.operators import checks
from cuvee.operators.checks import GateFailure, enforce
from cuvee.plans import outputs
from cuvee.plans.monthly import MonthlyClose
from cuvee.schemas import PERIOD
from cuvee.session import StageArea, run_together, stage_table
from cuvee.sources.exports import Exports, complete_periods
from cuvee.sources.months import write_months
from cuvee.sources.tables import CatalogTarget, JdbcTarget, publish_tables, read_published


@dataclass
class CloseOutputs:
    """Where a close writes; every path is a folder."""

    root: str
    target: CatalogTarget | JdbcTarget | None = None

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def published(self) -> CatalogTarget | JdbcTarget:
        # Each folder has a database of its own, so no run writes into another's tables.
        name = hashlib.sha1(self.root.rstrip("/").encode()).hexdigest()[:10]
        return self.target or CatalogTarget(f"cuvee_published_{name}", self.path("published"))


@dataclass
class CloseResult:
    """What a close produced."""

    rows: DataFrame            # segmented rows of the published months
    gates: DataFrame           # every blocking check of every month
    published_months: list[str]
    failed_months: list[str]
    published_checks: DataFrame | None = None   # reported, never blocking


def latest_complete_month(exports: Exports) -> str | None:
    """The most recent month whose erp, link and web files have all landed."""
    row = complete_periods(exports.files).agg(F.max(PERIOD).alias("m")).collect()[0]
    return row["m"]


def close_months(exports: Exports, outputs_at: CloseOutputs, blocking: bool = False,
                 replace_months_only: bool = False) -> CloseResult:
    """Run the monthly close over every month present in ``exports``.

    With ``blocking`` a failed gate raises (after listing every failure of
    every month) before any output is written; otherwise failed months are
    simply not published.  The published tables are replaced whole unless
    ``replace_months_only``, which replaces only the months closed here.
    """
    plan = MonthlyClose(exports)
    area = StageArea(exports.files.sparkSession)
    staged = plan.with_stages(
        clean_erp=area.stage(plan.clean_erp, "clean_erp"),
        clean_link=area.stage(plan.clean_link, "clean_link"),
        clean_web=area.stage(plan.clean_web, "clean_web"),
    )
    staged = staged.with_stages(
        clean_erp=staged.clean_erp, clean_link=staged.clean_link, clean_web=staged.clean_web,
        joined=area.stage(staged.joined, "joined"))
    staged = staged.with_stages(
        clean_erp=staged.clean_erp, clean_link=staged.clean_link, clean_web=staged.clean_web,
        joined=staged.joined, segmented=area.stage(staged.segmented, "segmented"))

    # The gate table has one row per month and check: bounded, so one file.
    # repartition (not coalesce) keeps the checks' own stages parallel.
    gates = stage_table(staged.blocking_checks().repartition(1), "gates")
    failed = sorted(r[PERIOD] for r in gates.where(~F.col("passed")).select(PERIOD).distinct().collect())
    complete = {r[PERIOD] for r in staged.complete_periods.collect()}
    published = sorted(complete - set(failed))
    keep = F.col(PERIOD).isin(published)
    rows = staged.segmented.where(keep)
    # A month that its report can't hold stops the close here, before any output changes.
    outputs.check_report_sizes(rows)
    write_months(gates, outputs_at.path("gates"))
    if blocking and failed:
        area.release("clean_erp", "clean_link", "clean_web", "joined", "segmented")
        enforce(gates, blocking=True)
    # One row per month closed here, replaced on rerun: readers of the
    # month-partitioned outputs use it to know which months currently stand.
    status = [(m, m in published) for m in sorted(complete | set(failed))]
    write_months(staged.spark.createDataFrame(status, "period string, published boolean").coalesce(1),
                 outputs_at.path("status"))
    # Outputs that a month closed here no longer has are emptied.
    closed = [m for m, _ in status]

    writes = []
    if closed:
        for name, df in (("clean/erp", staged.clean_erp), ("clean/link", staged.clean_link),
                         ("clean/web", staged.clean_web)):
            writes.append(_writer(df.where(keep), outputs_at.path(name), closed))
        writes.append(_writer(rows.drop("z_score", "segment"), outputs_at.path("ca_par_produit"), closed))
        writes.append(lambda: outputs.write_segment_extracts(
            outputs.number_extract_lines(rows), outputs_at.path("extracts"), closed))
        writes.append(lambda: outputs.write_report_workbooks(
            rows.drop("z_score", "segment"), outputs_at.path("reports")).collect())
        writes.append(lambda: outputs.withdraw_reports(
            staged.spark, outputs_at.path("reports"), set(closed) - set(published)))
    publishing = bool(closed) or not replace_months_only
    if publishing:
        # A whole-table replacement with no passing month leaves empty tables.
        writes.append(lambda: publish_tables(outputs.published_frames(rows), outputs_at.published,
                                             months=closed if replace_months_only else None))
    run_together(writes)
    published_checks = None
    if publishing:
        published_checks = check_publication(rows, published, outputs_at, exports.expected)
        write_months(published_checks, outputs_at.path("published_checks"))
    # The returned rows and gate table read the segmented and gate stages;
    # the clean and joined stages are no longer read by anything.
    area.release("clean_erp", "clean_link", "clean_web", "joined")
    return CloseResult(rows=rows, gates=gates, published_months=published, failed_months=failed,
                       published_checks=published_checks)


def check_publication(rows: DataFrame, months: list[str], outputs_at: CloseOutputs,
                      expected: DataFrame | None) -> DataFrame:
    """Compare the published tables, for the months just closed, with their source rows.

    Reported and written, never raised: a publication problem does not undo
    a month whose gates passed.  The rows are staged since several checks read
    them.
    """
    spark = rows.sparkSession
    keep = F.col(PERIOD).isin(months)
    local = outputs.published_frames(rows)
    remote = {n: read_published(spark, outputs_at.published, n).where(keep) for n in local}
    if expected is not None:
        expected = expected.where(keep)
    result = checks.check_published(local, remote, expected, outputs.REVENUE_TABLE, outputs.PREMIUM_TABLE)
    return stage_table(result.repartition(1), "published_checks")


def _writer(df: DataFrame, path: str, months: list[str]):
    def write() -> None:
        write_months(df, path, months)

    return write


def close_month(exports: Exports, month: str, outputs_at: CloseOutputs) -> CloseResult:
    """The monthly run for one month: only its files are read.

    Stops before any write when a source file of the month is missing, and
    raises after listing every failed check when a gate fails; other months'
    outputs are untouched.
    """
    month_exports = exports.restrict_to_periods([month])
    kinds = {r["kind"] for r in month_exports.files.select("kind").distinct().collect()}
    missing = sorted({"erp", "link", "web"} - kinds)
    if missing:
        raise GateFailure([{"period": month, "check": "drop_complete", "subject": "files",
                            "observed": float(3 - len(missing)), "expected": 3.0}])
    return close_months(month_exports, outputs_at, blocking=True, replace_months_only=True)
