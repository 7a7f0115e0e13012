"""Month figures kept current while export files land in pieces, late or out of order.

A delivery brings some rows of one export file of a month.  Each micro-batch of
deliveries stores its usable rows, works out the joined rows anew for the products that
these rows touch, and restates the figures of its months for every landing time.

What is known of a month lies in ``dest`` between deliveries:

- ``landings`` and ``rows/<kind>``: the deliveries and their usable rows, per batch;
- ``products``: for each product that a batch touched, its joined rows and from when to
  when each of them held; the latest batch's entry counts;
- ``figures``: per month and landing time, the result.

Every part is derived from stored rows alone and written per batch or month, so a batch
that is replayed after a failure replaces its own work, and neither the order of the
deliveries nor their division into batches matters.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuvee.functions import nan_to_null
from cuvee.operators.cleaning import drop_incomplete, is_product_row
from cuvee.operators.dedup import first_per_key
from cuvee.operators.revenue import line_amount, money_sum
from cuvee.operators.segmentation import PREMIUM, segment, zscore
from cuvee.schemas import ERP_REQUIRED, EXPORT_KINDS, PERIOD, SOURCE_ORDER
from cuvee.sources.months import write_months

DELIVERY_SCHEMA = f"delivery_id long, {PERIOD} string, kind string, landed_at timestamp_ntz"
PRODUCT_VALUES = ("sku", "nom_produit", "price", "total_sales", "ca_produit")
LANDED = (PERIOD, "landed_at")


def usable_rows(kind: str, rows: DataFrame) -> DataFrame:
    """The rows that cleaning may keep, with only the columns that revenue needs."""
    position = (*LANDED, *SOURCE_ORDER)
    if kind == "erp":
        return drop_incomplete(rows.withColumn("price", nan_to_null("price")), ERP_REQUIRED).select(
            *position, "product_id", "price")
    if kind == "link":
        return drop_incomplete(rows, ["product_id"]).select(*position, "product_id", F.col("id_web").alias("sku"))
    return rows.where(is_product_row()).select(*position, "sku", F.col("post_title").alias("nom_produit"), "total_sales")


def winning_spans(rows: DataFrame, key: str) -> DataFrame:
    """The rows that were ever first in source order for their key, with the time they held.

    A row holds from its landing until one before it in source order lands.  One row per
    key and landing time is kept first, so a key's window is as long as it has landings.
    """
    firsts = first_per_key(rows, [*LANDED, key], SOURCE_ORDER)
    before = Window.partitionBy(PERIOD, key).orderBy(*SOURCE_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    return (firsts.withColumn("until", F.min("landed_at").over(before))
            .where(F.col("until").isNull() | (F.col("landed_at") < F.col("until"))).drop(*SOURCE_ORDER))


def joined_spans(erp: DataFrame, links: DataFrame, web: DataFrame) -> DataFrame:
    """Revenue rows of each product with the span of time, ``since`` to ``until``, in which they held."""

    def spans(rows: DataFrame, key: str, side: str) -> DataFrame:
        return winning_spans(rows, key).withColumnsRenamed({"landed_at": f"since_{side}", "until": f"until_{side}"})

    joined = (spans(erp, "product_id", "erp").join(spans(links, "product_id", "link"), [PERIOD, "product_id"])
              .join(spans(web, "sku", "web"), [PERIOD, "sku"]))
    since = F.greatest(*[f"since_{side}" for side in EXPORT_KINDS])
    until = F.least(*[f"until_{side}" for side in EXPORT_KINDS])
    return (joined.withColumn("ca_produit", line_amount("price", "total_sales"))
            .select(PERIOD, "product_id", *PRODUCT_VALUES, since.alias("since"), until.alias("until"))
            .where(F.col("until").isNull() | (F.col("since") < F.col("until"))))


def figures_by_landing(spans: DataFrame, landings: DataFrame) -> DataFrame:
    """The monthly figures at each landing time of a month, once each kind has landed."""
    times = F.array_sort(F.collect_set("landed_at"))
    first_of = [F.min(F.when(F.col("kind") == kind, F.col("landed_at"))) for kind in EXPORT_KINDS]
    complete = F.when(F.count_distinct(F.when(F.col("kind").isin(*EXPORT_KINDS), F.col("kind"))) == len(EXPORT_KINDS),
                      F.greatest(*first_of))
    # One row per month, holding its few landing times.
    months = landings.groupBy(PERIOD).agg(times.alias("_all"), complete.alias("_first")).where(
        F.col("_first").isNotNull()).select(PERIOD, F.expr("filter(_all, t -> t >= _first)").alias("times"))
    at = months.select(PERIOD, F.posexplode("times").alias("at", "landed_at"))
    held = F.expr("filter(sequence(0, size(times) - 1), i -> times[i] >= since and (until is null or times[i] < until))")
    rows = spans.join(F.broadcast(months), PERIOD).select(
        PERIOD, "product_id", *PRODUCT_VALUES, F.size("times").alias("_times"), F.explode(held).alias("at"))

    per_time = segment(zscore(rows, by=(PERIOD, "at"))).groupBy(PERIOD, "at").agg(
        F.count(F.lit(1)).alias("joined_rows"), money_sum("ca_produit").alias("total_revenue"),
        F.count_if(F.col("segment") == PREMIUM).alias("premium_count"))

    # A product's rows over the landing times: it changed where its row is new or differs
    # from the one before, and after its last row in a series.
    product = Window.partitionBy(PERIOD, "product_id").orderBy("at")
    row = F.struct(*PRODUCT_VALUES)
    same = (F.lag("at").over(product) == F.col("at") - 1) & F.lag(row).over(product).eqNullSafe(row)
    goes = (F.coalesce(F.lead("at").over(product), F.lit(-1)) != F.col("at") + 1) & (F.col("at") + 1 < F.col("_times"))
    changes = rows.select(PERIOD, F.array(
        F.when(~F.coalesce(same, F.lit(False)), F.col("at")), F.when(goes, F.col("at") + 1)).alias("_changes")
    ).select(PERIOD, F.explode(F.array_compact("_changes")).alias("at"))
    changed = changes.groupBy(PERIOD, "at").agg(F.count(F.lit(1)).alias("changed_products"))

    found = at.join(per_time, [PERIOD, "at"], "left").join(changed, [PERIOD, "at"], "left")
    counts = {name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
              for name in ("joined_rows", "premium_count", "changed_products")}
    return found.select(*LANDED, counts["joined_rows"], F.coalesce("total_revenue", F.lit(0.0)).alias("total_revenue"),
                        counts["premium_count"], counts["changed_products"])


FIGURES_SCHEMA = ("landed_at timestamp_ntz, joined_rows long, total_revenue double, premium_count long, "
                  f"changed_products long, {PERIOD} string")


def _handle_batch(exports: Mapping[str, DataFrame], dest: str):
    root = dest.rstrip("/")

    def store(df: DataFrame, name: str, batch_id: int) -> DataFrame:
        """Replace this batch's part of a stored table; returns that part."""
        path = f"{root}/{name}/batch_id={batch_id}"
        df.write.mode("overwrite").parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def known(part: DataFrame, name: str, months: list[str], batch_id: int) -> DataFrame:
        """A stored table up to this batch, for some months."""
        return (part.sparkSession.read.schema(f"{part.schema.toDDL()}, batch_id long").parquet(f"{root}/{name}")
                .where(F.col(PERIOD).isin(months) & (F.col("batch_id") <= batch_id)))

    def handle(batch: DataFrame, batch_id: int) -> None:
        deliveries = store(batch.distinct(), "landings", batch_id)
        months = [r[PERIOD] for r in deliveries.select(PERIOD).distinct().collect()]
        new, all_rows = {}, {}
        for kind in EXPORT_KINDS:
            landed = exports[kind].join(deliveries.where(F.col("kind") == kind), "delivery_id")
            new[kind] = store(usable_rows(kind, landed), f"rows/{kind}", batch_id)
            all_rows[kind] = known(new[kind], f"rows/{kind}", months, batch_id).drop("batch_id")

        # A web row touches every product that a link row of the month ties to its sku.
        by_sku = all_rows["link"].join(new["web"].select(PERIOD, "sku").distinct(), [PERIOD, "sku"], "left_semi")
        key = [PERIOD, "product_id"]
        touched = new["erp"].select(*key).union(new["link"].select(*key)).union(by_sku.select(*key)).distinct()
        links = all_rows["link"].join(touched, key, "left_semi")
        spans = joined_spans(all_rows["erp"].join(touched, key, "left_semi"), links,
                             all_rows["web"].join(links.select(PERIOD, "sku").distinct(), [PERIOD, "sku"], "left_semi"))
        rows_held = spans.groupBy(*key).agg(F.collect_list(F.struct(*PRODUCT_VALUES, "since", "until")).alias("held"))
        # A touched product without joined rows gets an entry as well, which replaces its earlier one.
        part = store(touched.join(rows_held, key, "left"), "products", batch_id)

        latest = known(part, "products", months, batch_id).groupBy(*key).agg(F.max_by("held", "batch_id").alias("held"))
        landings = known(deliveries, "landings", months, batch_id)
        figures = figures_by_landing(latest.select(*key, F.inline("held")), landings)
        write_months(figures, f"{root}/figures", months)

    return handle


def run_on_delivery(spark: SparkSession, inbox: str, exports: Mapping[str, DataFrame], dest: str, checkpoint: str,
                    files_per_trigger: int | None = None) -> None:
    """Process every delivery listed in ``inbox`` and not yet seen, then stop.

    ``inbox`` holds Parquet files of ``DELIVERY_SCHEMA``; ``exports`` has the rows of
    each kind (erp, link, web) with their ``delivery_id``.  A restart with the same
    ``checkpoint`` repeats no finished delivery.
    """
    reader = spark.readStream.schema(DELIVERY_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    query = (reader.parquet(inbox).writeStream.foreachBatch(_handle_batch(exports, dest))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_figures(spark: SparkSession, dest: str) -> DataFrame:
    """Per month and landing time, the figures as they were known then."""
    return spark.read.schema(FIGURES_SCHEMA).parquet(f"{dest.rstrip('/')}/figures").select(
        *LANDED, "joined_rows", "total_revenue", "premium_count", "changed_products")
