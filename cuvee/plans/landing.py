"""Landing the monthly drops in the raw layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.schemas import PERIOD, SOURCE_ORDER
from cuvee.session import run_together
from cuvee.sources.exports import Exports, complete_periods, with_period
from cuvee.sources.months import write_months


def _writer(df: DataFrame, path: str):
    def write() -> None:
        write_months(df, path)

    return write


def land_exports(exports: Exports, dest: str) -> DataFrame:
    """Copy complete months' rows to ``dest/<kind>``; report raw rows per file.

    A month whose drop lacks an erp, link or web file is refused: none of its
    rows are written.  Rows keep their file and row position; partitions are
    per month, replaced on rerun.  The report has one row per landed file:
    rows counted once per ``(file_id, src_row)``, 0 for a file without rows,
    and whether its month is complete.
    """
    complete = complete_periods(exports.files)
    counts = []
    writes = []
    for kind, rows in (("erp", exports.erp), ("link", exports.link), ("web", exports.web)):
        landed = with_period(rows, exports.files) \
            .join(F.broadcast(complete), PERIOD, "left_semi")
        writes.append(_writer(landed, f"{dest.rstrip('/')}/{kind}"))
        counts.append(rows.select(*SOURCE_ORDER).distinct().groupBy("file_id")
                      .agg(F.count(F.lit(1)).alias("raw_rows")).withColumn("kind", F.lit(kind)))
    run_together(writes)
    all_counts = counts[0].unionByName(counts[1]).unionByName(counts[2])
    flagged = complete.withColumn("complete", F.lit(True))
    return (
        exports.files.select("file_id", PERIOD, "kind")
        .join(all_counts, ["file_id", "kind"], "left")
        .join(F.broadcast(flagged), PERIOD, "left")
        .select("file_id", PERIOD, "kind",
                F.coalesce("raw_rows", F.lit(0)).cast("long").alias("raw_rows"),
                F.coalesce("complete", F.lit(False)).alias("complete"))
    )
