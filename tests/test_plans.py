"""Shapes of the physical plans of every job that only reads."""

from __future__ import annotations

import inspect
import os
import re

import pytest

from cuvee.plans import jobs

# Jobs that write files or tables as part of their work.
WRITING = {
    "close_all_months", "close_one_month", "publish_result_tables", "verify_published_tables",
    "write_segment_extracts", "write_report_workbooks", "csv_round_trip", "land_raw_exports",
    "rejected_rows_by_reason", "link_mapping_clusters", "rank_link_candidates",
}
READING = sorted(
    name for name, fn in vars(jobs).items()
    if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
    and list(inspect.signature(fn).parameters) == ["spark", "data_dir"] and name not in WRITING
)


@pytest.mark.parametrize("name", READING)
def test_plan_has_no_cross_join_no_row_udf_and_keyed_windows(spark, data_root, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    for spec in re.findall(r"windowspecdefinition\(([^)]*)\)", plan):
        first = spec.split(",")[0].strip()
        assert not re.search(r"\b(ASC|DESC)\b", first), f"window without partition key: {spec}"
