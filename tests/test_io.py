"""Sources and sinks: CSV, workbooks, extracts, published tables, closes, the stream."""

from __future__ import annotations

import csv
import glob
import io
import os
import tracemalloc
import zipfile
from datetime import datetime
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuvee.operators import checks
from cuvee.operators.checks import GateFailure
from cuvee.plans import outputs
from cuvee.plans.close import CloseOutputs, close_month, close_months
from cuvee.plans.landing import land_exports
from cuvee.plans.monthly import MonthlyClose
from cuvee.plans.round_trip import csv_round_trip, row_digest
from cuvee.session import ensure_checkpoint_dir
from cuvee.sources.csv import read_csv_inferred, read_csv_typed, write_csv
from cuvee.sources.tables import CatalogTarget, publish_tables, read_published
from cuvee.streaming.drops import MANIFEST_SCHEMA, published_rows, run_on_arrival
from tests.conftest import handmade_month, make_exports, manifest_rows, web_row

# Made-up text that exercises quoting, line breaks, spaces and accents.
AWKWARD = ['Rosé "A", 75cl', "two\nlines", "  padded  ", "é decomposed", "", None, "00123", "a\\b"]


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_csv_keeps_text_exactly(spark, scratch):
    df = spark.createDataFrame([(i, t, f"{i:05d}", float(i) / 3) for i, t in enumerate(AWKWARD)],
                               "id long, text string, sku string, x double")
    path = f"{scratch}/t"
    write_csv(df, path)
    assert sorted(read_csv_typed(spark, path, df.schema).collect()) == sorted(df.collect())
    inferred = read_csv_inferred(spark, path, text_columns=["sku"])
    assert dict(inferred.dtypes)["sku"] == "string"
    assert sorted(r["sku"] for r in inferred.collect()) == sorted(f"{i:05d}" for i in range(len(AWKWARD)))
    counts = {r["mode"]: r for r in csv_round_trip("t", df, f"{scratch}/rt", ["sku"]).collect()}
    assert all(r["rows_read"] == r["rows_written"] == len(AWKWARD) and r["mismatched"] == 0
               for r in counts.values())


def test_row_digests_are_short_and_tell_rows_apart(spark):
    rows = [("a", None), (None, "a"), ("a", ""), ("", "a"), ("a", "-"), ("1:a", None), ("é", "x" * 1000), (None, None)]
    df = spark.createDataFrame(rows + rows, "a string, b string")
    digests = [bytes(r[0]) for r in df.select(row_digest(df)).collect()]
    assert digests[:8] == digests[8:] and len(set(digests)) == 8
    assert {len(d) for d in digests} == {16}


def test_a_cluster_without_a_shared_checkpoint_folder_is_an_error():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="spark://host:7077")
    session = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default: default))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(session)


def _two_months(spark, expected=None):
    erp1, link1, web1 = handmade_month("2024-01", month_index=0)
    erp2, link2, web2 = handmade_month("2024-02", month_index=1)
    files = manifest_rows(["2024-01", "2024-02"])
    return make_exports(spark, files, erp1 + erp2, link1 + link2, web1 + web2, expected)


def test_extracts_are_sorted_with_header(spark, scratch):
    rows = [("2024-01" if i % 3 else "2024-02", i, f"s{i}", f"name {i}", float(i % 17), 1, 1.0, 0.0,
             "premium" if i % 5 == 0 else "ordinary") for i in range(300)]
    seg = spark.createDataFrame(rows, "period string, product_id long, sku string, nom_produit string, "
                                "price double, total_sales long, ca_produit double, z_score double, "
                                "segment string")
    lines = outputs.number_extract_lines(seg)
    outputs.write_segment_extracts(lines, f"{scratch}/ex")
    for folder in glob.glob(f"{_local(scratch)}/ex/period=*/segment=*"):
        read = []
        for part in sorted(glob.glob(f"{folder}/part-*.csv")):
            with open(part, newline="", encoding="utf-8") as fh:
                records = list(csv.reader(fh))
            assert records[0] == list(outputs.EXTRACT_COLUMNS)
            read += [(-float(r[3]), int(r[0])) for r in records[1:]]
        assert read == sorted(read) and len(read) > 0
    assert lines.agg(F.max("line")).collect()[0][0] == max(
        r["n"] for r in seg.groupBy("period", "segment").agg(F.count(F.lit(1)).alias("n")).collect())


def test_publish_twice_keeps_one_copy_and_verify_reports_a_loss(spark, scratch):
    seg = MonthlyClose(_two_months(spark)).segmented
    frames = outputs.published_frames(seg)
    target = CatalogTarget("cuvee_test_publish", f"{scratch}/pub")
    publish_tables(frames, target)
    publish_tables(frames, target)
    assert read_published(spark, target, "ca_par_produit").count() == 12
    remote = {n: read_published(spark, target, n) for n in frames}
    ok = checks.check_published(frames, remote, None, "ca_par_produit", "vins_premium").collect()
    assert all(r["passed"] for r in ok)
    remote["ca_par_produit"] = remote["ca_par_produit"].where(F.col("product_id") != 1)
    bad = checks.check_published(frames, remote, None, "ca_par_produit", "vins_premium")
    assert checks.failures(bad).count() == 2


def test_close_publishes_only_passing_months(spark, scratch):
    exports = _two_months(spark, expected=[("2024-02", None, 171.0, None)])
    result = close_months(exports, CloseOutputs(f"{scratch}/close"))
    assert result.published_months == ["2024-01"] and result.failed_months == ["2024-02"]
    assert {r["period"] for r in result.rows.collect()} == {"2024-01"}
    assert spark.read.parquet(f"{scratch}/close/gates").where(~F.col("passed")).count() == 1
    assert not glob.glob(f"{_local(scratch)}/close/extracts/period=2024-02")
    again = close_months(exports, CloseOutputs(f"{scratch}/close"))
    assert again.rows.count() == 6
    assert spark.read.parquet(f"{scratch}/close/ca_par_produit").count() == 6


def test_blocking_close_of_a_failing_month_writes_nothing(spark, scratch):
    exports = _two_months(spark, expected=[("2024-02", None, 171.0, None)])
    with pytest.raises(GateFailure) as info:
        close_month(exports, "2024-02", CloseOutputs(f"{scratch}/one"))
    assert "total_revenue" in str(info.value)
    assert not glob.glob(f"{_local(scratch)}/one/extracts") and not glob.glob(f"{_local(scratch)}/one/reports")
    rows = close_month(exports, "2024-01", CloseOutputs(f"{scratch}/one")).rows
    assert rows.count() == 6


def test_stream_matches_batch_after_a_restart(spark, scratch):
    exports = _two_months(spark)
    inbox = f"{_local(scratch)}/inbox"
    manifest = sorted(manifest_rows(["2024-01", "2024-02"]), key=lambda r: r[4])
    for i, row in enumerate(manifest):
        spark.createDataFrame([row], MANIFEST_SCHEMA).coalesce(1).write.parquet(f"{inbox}/arrival-{i:03d}")
        for name in glob.glob(f"{inbox}/arrival-{i:03d}/*.parquet"):
            os.utime(name, (1_700_000_000 + i, 1_700_000_000 + i))
    flat = f"{_local(scratch)}/flat"
    os.makedirs(flat)
    for i, name in enumerate(sorted(glob.glob(f"{inbox}/arrival-*/*.parquet"))):
        target = f"{flat}/m{i:03d}.parquet"
        os.link(name, target)
    partial = f"{_local(scratch)}/partial"
    os.makedirs(partial)
    for name in sorted(glob.glob(f"{flat}/*.parquet"))[:4]:
        os.link(name, f"{partial}/{os.path.basename(name)}")
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    run_on_arrival(spark, partial, exports, out, ckpt, files_per_trigger=1)
    assert {r["period"] for r in published_rows(spark, out).collect()} == {"2024-01"}
    for name in sorted(glob.glob(f"{flat}/*.parquet"))[4:]:
        os.link(name, f"{partial}/{os.path.basename(name)}")
    run_on_arrival(spark, partial, exports, out, ckpt, files_per_trigger=1)
    batch = close_months(exports, CloseOutputs(f"{scratch}/batch")).rows
    key = ["period", "product_id"]
    assert sorted(published_rows(spark, out).select(*key).collect()) == sorted(batch.select(*key).collect())
    batches = spark.read.parquet(f"{out}/arrivals").select("batch_id").distinct().count()
    assert batches == len(manifest)


def test_csv_with_another_delimiter(spark, scratch):
    df = spark.createDataFrame([(1, "a;b", "x,y")], "id long, s string, t string")
    write_csv(df, f"{scratch}/semi", sep=";")
    with open(glob.glob(f"{_local(scratch)}/semi/part-*.csv")[0], encoding="utf-8") as fh:
        assert fh.readline().strip() == "id;s;t"
    assert read_csv_typed(spark, f"{scratch}/semi", df.schema, sep=";").collect() == df.collect()
    assert read_csv_inferred(spark, f"{scratch}/semi", sep=";").collect()[0]["s"] == "a;b"


def test_landing_refuses_incomplete_months(spark, scratch):
    exports = _two_months(spark)
    files = exports.files.where(~((F.col("period") == "2024-02") & (F.col("kind") == "link")))
    exports = type(exports)(files, exports.erp, exports.link, exports.web, exports.expected)
    report = {r["file_id"]: r for r in land_exports(exports, f"{scratch}/raw").collect()}
    assert len(report) == 5
    assert all(r["complete"] == (r["period"] == "2024-01") for r in report.values())
    assert report[100]["raw_rows"] == 10 and report[102]["raw_rows"] == 9
    landed = spark.read.parquet(f"{scratch}/raw/erp")
    assert {r["period"] for r in landed.select("period").distinct().collect()} == {"2024-01"}
    assert landed.count() == 10


def test_close_with_no_passing_month_publishes_empty_tables(spark, scratch):
    exports = _two_months(spark, expected=[("2024-01", 1, None, None), ("2024-02", 1, None, None)])
    result = close_months(exports, CloseOutputs(f"{scratch}/none"))
    assert result.published_months == [] and result.rows.count() == 0
    assert read_published(spark, result_target(scratch), "vins_premium").count() == 0


def result_target(scratch: str) -> CatalogTarget:
    return CloseOutputs(f"{scratch}/none").published


def test_month_without_premium_gets_a_header_only_extract(spark, scratch):
    rows = [("2024-01", i, f"s{i}", "n", float(i), 1, 1.0, 0.0, "ordinary") for i in range(5)]
    seg = spark.createDataFrame(rows, "period string, product_id long, sku string, nom_produit string, "
                                "price double, total_sales long, ca_produit double, z_score double, "
                                "segment string")
    outputs.write_segment_extracts(outputs.number_extract_lines(seg), f"{scratch}/ex")
    premium = glob.glob(f"{_local(scratch)}/ex/period=2024-01/segment=premium/*.csv")
    assert len(premium) == 1
    with open(premium[0], encoding="utf-8") as fh:
        assert fh.read() == ",".join(outputs.EXTRACT_COLUMNS) + "\n"
    back = outputs.read_segment_extracts(spark, f"{scratch}/ex")
    assert back.where(F.col("segment") == "premium").count() == 0
    assert back.where(F.col("segment") == "ordinary").count() == 5


def test_close_checks_the_published_tables(spark, scratch):
    exports = _two_months(spark, expected=[("2024-01", None, 170.0, 1)])
    result = close_months(exports, CloseOutputs(f"{scratch}/pubcheck"))
    rows = result.published_checks.collect()
    assert rows and all(r["passed"] for r in rows)
    assert {(r["check"], r["subject"]) for r in rows if r["period"] == "2024-01"} >= {
        ("row_count", "ca_par_produit"), ("total_revenue", "ca_par_produit"), ("premium_count", "vins_premium")}
    one = close_month(exports, "2024-02", CloseOutputs(f"{scratch}/pubcheck"))
    assert {r["period"] for r in one.published_checks.collect()} == {"2024-02"}
    assert spark.read.parquet(f"{scratch}/pubcheck/published_checks").select("period").distinct().count() == 2


def test_close_removes_only_its_released_stages(spark, scratch):
    stages = f"{_local(spark.sparkContext.getCheckpointDir())}/stages"
    before = set(glob.glob(f"{stages}/*"))
    result = close_months(_two_months(spark), CloseOutputs(f"{scratch}/stages"))
    created = set(glob.glob(f"{stages}/*")) - before
    names = {os.path.basename(p).rsplit("-", 1)[0] for p in created}
    assert {"segmented", "gates", "published_checks"} <= names
    assert not names & {"clean_erp", "clean_link", "clean_web", "joined"}
    assert result.rows.count() == 12
    assert all(p in set(glob.glob(f"{stages}/*")) for p in before)


def _inbox(spark, manifest: list[tuple], folder: str) -> None:
    """One manifest file per arrival, modification times in arrival order."""
    os.makedirs(folder, exist_ok=True)
    staging = f"{folder}-staging"
    for i, row in enumerate(manifest):
        spark.createDataFrame([row], MANIFEST_SCHEMA).coalesce(1).write.parquet(f"{staging}/a{i:03d}")
        part = glob.glob(f"{staging}/a{i:03d}/*.parquet")[0]
        target = f"{folder}/arrival-{i:03d}.parquet"
        os.link(part, target)
        os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))


def test_stream_recomputes_a_month_when_a_late_file_lands(spark, scratch):
    erp1, link1, web1 = handmade_month("2024-01", month_index=0)
    erp2, link2, web2 = handmade_month("2024-02", month_index=1)
    # Made-up late files of January: one more product, its link and its web row.
    erp_late = [(150, 1, 8, 1, 20.0, 1, "instock")]
    link_late = [(151, 1, 8, "108")]
    web_late = [web_row(152, 1, "108", "product", "H", 2)]
    files = manifest_rows(["2024-01", "2024-02"]) + [
        (150 + k, "2024-01", kind, f"drops/2024-01/{kind}-late.xlsx", datetime(2024, 3, 20, 8, k), 10)
        for k, kind in enumerate(("erp", "link", "web"))]
    exports = make_exports(spark, files, erp1 + erp2 + erp_late, link1 + link2 + link_late,
                           web1 + web2 + web_late)
    inbox = f"{_local(scratch)}/late-inbox"
    _inbox(spark, sorted(files, key=lambda r: r[4]), inbox)
    out = f"{scratch}/late-out"
    run_on_arrival(spark, inbox, exports, out, f"{scratch}/late-ckpt", files_per_trigger=1)
    streamed = published_rows(spark, out)
    january = {r["product_id"] for r in streamed.where(F.col("period") == "2024-01").collect()}
    assert january == {1, 2, 3, 4, 5, 6, 8}
    batch = close_months(exports, CloseOutputs(f"{scratch}/late-batch")).rows
    key = ["period", "product_id", "segment"]
    assert sorted(streamed.select(*key).collect()) == sorted(batch.select(*key).collect())
