"""Processing monthly drops as their files land.

The landing manifest is read as a file stream (one or more manifest rows per
file in the inbox).  Each micro-batch:

1. records its manifest rows under ``arrivals/batch_id=N`` (rewritten, never
   appended, if the batch is replayed after a failure);
2. finds the months it touches whose erp, link and web files have now all
   arrived;
3. recomputes each such month whole from all its arrived files, runs the
   month's blocking gates, and replaces the month's outputs;
4. records per month whether it is published.

A z-score needs the whole month, so nothing is computed per file; the stream
only decides which months to recompute.  Progress lives in the stream's
checkpoint, so a restart reprocesses no finished arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuvee.plans.close import CloseOutputs, close_months
from cuvee.schemas import EXPORT_KINDS, PERIOD
from cuvee.sources.exports import Exports, complete_periods
from cuvee.sources.months import write_months

MANIFEST_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField(PERIOD, T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
    T.StructField("byte_size", T.LongType()),
])


SEGMENTED_SCHEMA = (
    "product_id bigint, sku string, nom_produit string, price double, total_sales bigint, "
    "ca_produit double, z_score double, segment string, period string")


def _paths(dest: str) -> dict[str, str]:
    root = dest.rstrip("/")
    return {name: f"{root}/{name}" for name in ("arrivals", "status", "segmented", "outputs")}


def _handle_batch(exports: Exports, dest: str):
    paths = _paths(dest)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{paths['arrivals']}/batch_id={batch_id}")
        arrived = spark.read.schema(MANIFEST_SCHEMA).parquet(paths["arrivals"]).select(
            *[f.name for f in MANIFEST_SCHEMA.fields]).distinct()
        touched = batch.select(PERIOD).distinct()
        ready = [r[PERIOD] for r in complete_periods(arrived).join(touched, PERIOD, "left_semi").collect()]
        if not ready:
            return
        month_files = arrived.where(F.col(PERIOD).isin(ready) & F.col("kind").isin(*EXPORT_KINDS))
        month_exports = Exports(
            files=month_files,
            erp=exports.erp, link=exports.link, web=exports.web,
            expected=None if exports.expected is None else exports.expected.where(F.col(PERIOD).isin(ready)),
        ).restrict_to_files(month_files)
        result = close_months(month_exports, CloseOutputs(paths["outputs"]), replace_months_only=True)
        write_months(result.rows, paths["segmented"], ready)
        status = spark.createDataFrame(
            [(m, m in result.published_months, int(batch_id)) for m in ready],
            "period string, published boolean, batch_id long")
        write_months(status, paths["status"])

    return handle


def run_on_arrival(spark: SparkSession, inbox: str, exports: Exports, dest: str, checkpoint: str,
                   files_per_trigger: int | None = None) -> None:
    """Process every manifest file in ``inbox`` not yet seen, then stop.

    ``exports`` are the export tables; a file's rows take part only once the
    file's manifest row has arrived.  Runs with an available-now trigger, so
    it can be scheduled like a batch job and resumed from ``checkpoint``.
    """
    reader = spark.readStream.schema(MANIFEST_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    query = (reader.parquet(inbox).writeStream
             .foreachBatch(_handle_batch(exports, dest))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def published_rows(spark: SparkSession, dest: str) -> DataFrame:
    """Segmented rows of every month currently published by the stream."""
    paths = _paths(dest)
    status = (spark.read.schema("published boolean, batch_id long, period string")
              .parquet(paths["status"]).where(F.col("published")).select(PERIOD))
    rows = spark.read.schema(SEGMENTED_SCHEMA).parquet(paths["segmented"])
    return rows.join(F.broadcast(status), PERIOD, "left_semi").select(
        PERIOD, "product_id", "sku", "nom_produit", "price", "total_sales", "ca_produit",
        "z_score", "segment")
