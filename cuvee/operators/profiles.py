"""Profiles of the raw exports and of what cleaning removes.

Raw rows are counted once per ``(file_id, src_row)``: rows landed twice are
identical copies, so a distinct over the few columns a profile needs (a hash
aggregate with a map-side step) removes them without shuffling wide text.
Counts that need "rows beyond the first per key" are two-level aggregates,
first by (month, key) then by month, which stay balanced when one key holds a
large share of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.functions import month_shift
from cuvee.operators.cleaning import blank_row, is_product_row
from cuvee.operators.dedup import surplus_by_group
from cuvee.operators.ordering import positions
from cuvee.schemas import ERP_REQUIRED, PERIOD, PRODUCT_POST_TYPE, SOURCE_ORDER, WEB_DATA

BY = (PERIOD,)


def _count(cond) -> F.Column:
    return F.count_if(cond).cast("long")


def web_export_profile(web_rows: DataFrame) -> DataFrame:
    """Rows, blank rows, row types, missing and repeated skus per month."""
    slim = web_rows.select(
        PERIOD, *SOURCE_ORDER, "post_type", "sku", blank_row(WEB_DATA).alias("_blank"),
    ).distinct()
    is_product = F.col("post_type") == F.lit(PRODUCT_POST_TYPE)
    per_sku = slim.groupBy(PERIOD, "sku").agg(
        F.count(F.lit(1)).alias("rows"),
        _count(F.col("_blank")).alias("blank_rows"),
        _count(is_product).alias("product_rows"),
        _count(F.col("post_type") == F.lit("attachment")).alias("attachment_rows"),
        _count(~F.col("_blank") & (F.col("post_type").isNull()
                                   | ~F.col("post_type").isin(PRODUCT_POST_TYPE, "attachment")))
        .alias("other_type_rows"),
        _count(~F.col("_blank") & F.col("sku").isNull()).alias("missing_sku"),
    )
    with_sku = F.col("sku").isNotNull()
    return per_sku.groupBy(PERIOD).agg(
        F.sum("rows").cast("long").alias("rows"),
        F.sum("blank_rows").cast("long").alias("blank_rows"),
        F.sum("product_rows").cast("long").alias("product_rows"),
        F.sum("attachment_rows").cast("long").alias("attachment_rows"),
        F.sum("other_type_rows").cast("long").alias("other_type_rows"),
        F.sum("missing_sku").cast("long").alias("missing_sku"),
        (F.sum(F.when(with_sku, F.col("product_rows")).otherwise(0))
         - F.count_if(with_sku & (F.col("product_rows") > 0))).cast("long").alias("duplicate_product_skus"),
    )


def erp_quality_report(erp_rows: DataFrame) -> DataFrame:
    """Missing values per column, unusable and suspicious prices, repeated products."""
    slim = erp_rows.select(PERIOD, *SOURCE_ORDER, *ERP_REQUIRED).distinct()
    price = F.col("price")
    per_product = slim.groupBy(PERIOD, "product_id").agg(
        F.count(F.lit(1)).alias("rows"),
        _count(F.col("onsale_web").isNull()).alias("null_onsale_web"),
        _count(price.isNull()).alias("null_price"),
        _count(F.isnan(price)).alias("nan_price"),
        _count(price < 0).alias("negative_price"),
        _count(price == 0).alias("zero_price"),
        _count(F.col("stock_quantity").isNull()).alias("null_stock_quantity"),
        _count(F.col("stock_status").isNull()).alias("null_stock_status"),
    )
    keyed = F.col("product_id").isNotNull()
    sums = [F.sum(c).cast("long").alias(c) for c in (
        "null_onsale_web", "null_price", "nan_price", "negative_price", "zero_price",
        "null_stock_quantity", "null_stock_status")]
    report = per_product.groupBy(PERIOD).agg(
        F.sum("rows").cast("long").alias("rows"),
        F.sum(F.when(~keyed, F.col("rows")).otherwise(0)).cast("long").alias("null_product_id"),
        *sums,
        (F.sum(F.when(keyed, F.col("rows")).otherwise(0)) - F.count_if(keyed)).cast("long")
        .alias("duplicate_products"),
    )
    return report.select(PERIOD, "rows", "null_product_id", "null_onsale_web", "null_price", "nan_price",
                         "negative_price", "zero_price", "null_stock_quantity", "null_stock_status",
                         "duplicate_products")


def link_quality_report(link_rows: DataFrame) -> DataFrame:
    """Missing web ids and web ids claimed by several products, per month."""
    slim = link_rows.select(PERIOD, *SOURCE_ORDER, "product_id", "id_web").distinct()
    keyed = F.col("product_id").isNotNull()
    per_product = slim.groupBy(PERIOD, "product_id").agg(
        F.count(F.lit(1)).alias("rows"), _count(F.col("id_web").isNull()).alias("null_id_web"))
    basic = per_product.groupBy(PERIOD).agg(
        F.sum("rows").cast("long").alias("rows"),
        F.sum(F.when(~keyed, F.col("rows")).otherwise(0)).cast("long").alias("null_product_id"),
        F.sum("null_id_web").cast("long").alias("null_id_web"),
        (F.sum(F.when(keyed, F.col("rows")).otherwise(0)) - F.count_if(keyed)).cast("long")
        .alias("duplicate_product_ids"),
    )
    pairs = slim.where(keyed & F.col("id_web").isNotNull()).select(PERIOD, "id_web", "product_id").distinct()
    shared = (pairs.groupBy(PERIOD, "id_web").agg(F.count(F.lit(1)).alias("_products"))
              .where(F.col("_products") >= 2))
    shared_counts = shared.groupBy(PERIOD).agg(F.count(F.lit(1)).cast("long").alias("shared_id_web"))
    products_on_shared = (
        pairs.join(shared.select(PERIOD, "id_web"), [PERIOD, "id_web"], "left_semi")
        .select(PERIOD, "product_id").distinct()
        .groupBy(PERIOD).agg(F.count(F.lit(1)).cast("long").alias("products_on_shared"))
    )
    return (
        basic.join(shared_counts, PERIOD, "left").join(products_on_shared, PERIOD, "left")
        .select(PERIOD, "rows", "null_product_id", "null_id_web", "duplicate_product_ids",
                F.coalesce("shared_id_web", F.lit(0)).cast("long").alias("shared_id_web"),
                F.coalesce("products_on_shared", F.lit(0)).cast("long").alias("products_on_shared"))
    )


def duplicate_key_counts(erp_rows: DataFrame, link_rows: DataFrame, web_rows: DataFrame) -> DataFrame:
    """Rows, distinct keys (NULL as one value) and surplus per month, export and key."""
    specs = [
        ("erp", "product_id", erp_rows),
        ("link", "product_id", link_rows),
        ("link", "id_web", link_rows),
        ("web", "sku", web_rows),
    ]
    frames = []
    for kind, key, rows in specs:
        once = rows.select(PERIOD, *SOURCE_ORDER, key).distinct()
        frames.append(
            surplus_by_group(once, [PERIOD], key).select(
                PERIOD, F.lit(kind).alias("kind"), F.lit(key).alias("key_column"),
                "rows", "distinct_keys", "surplus"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def erp_conflicting_duplicates(erp_rows: DataFrame) -> DataFrame:
    """ERP products repeated in a month with different values.

    Rows are first grouped by their values (NULL equals NULL, NaN equals NaN in
    Spark's grouping), keeping the earliest position of each variant; a product
    with two or more variants conflicts.
    """
    once = erp_rows.where(F.col("product_id").isNotNull()).select(
        PERIOD, *SOURCE_ORDER, *ERP_REQUIRED).distinct()
    variants = once.groupBy(PERIOD, *ERP_REQUIRED).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min(F.struct(*SOURCE_ORDER)).alias("_first"),
    )
    usable_price = F.when(~F.isnan("price"), F.col("price"))
    return (
        variants.groupBy(PERIOD, "product_id").agg(
            F.sum("_rows").cast("long").alias("copies"),
            F.count(F.lit(1)).alias("_variants"),
            F.count_distinct(usable_price).cast("long").alias("distinct_prices"),
            F.min_by(usable_price, "_first").alias("first_price"),
        )
        .where(F.col("_variants") >= 2)
        .select(PERIOD, "product_id", "copies", "distinct_prices", "first_price")
    )


def web_conflicting_duplicates(web_rows: DataFrame) -> DataFrame:
    """Web skus with several product rows in a month whose units sold disagree."""
    once = web_rows.where(is_product_row()).select(PERIOD, *SOURCE_ORDER, "sku", "total_sales").distinct()
    variants = once.groupBy(PERIOD, "sku", "total_sales").agg(
        F.count(F.lit(1)).alias("_rows"), F.min(F.struct(*SOURCE_ORDER)).alias("_first"))
    return (
        variants.groupBy(PERIOD, "sku").agg(
            F.sum("_rows").cast("long").alias("product_rows"),
            F.count(F.lit(1)).alias("_variants"),
            F.min("total_sales").alias("min_units"),
            F.max("total_sales").alias("max_units"),
            F.min_by("total_sales", "_first").alias("kept_units"),
        )
        .where(F.col("_variants") >= 2)
        .select(PERIOD, "sku", "product_rows", "min_units", "max_units", "kept_units")
    )


# Scheduled run of a month: 09:00 on the 15th of the following month.
RUN_DAY = 15
RUN_TIME = "09:00:00"


def scheduled_run(period: str | F.Column = PERIOD) -> F.Column:
    """The scheduled monthly run for a ``YYYY-MM`` period, as timestamp_ntz."""
    text = F.concat(month_shift(period, 1), F.lit(f"-{RUN_DAY:02d} {RUN_TIME}"))
    return F.to_timestamp_ntz(text, F.lit("yyyy-MM-dd HH:mm:ss"))


def late_file_report(files: DataFrame) -> DataFrame:
    """Files that landed after their month's scheduled run, with hours late."""
    with_run = files.select("file_id", PERIOD, "kind", scheduled_run().alias("scheduled_run"), "arrived_at")
    late_us = F.timestamp_diff("MICROSECOND", F.col("scheduled_run"), F.col("arrived_at"))
    return with_run.where(F.col("arrived_at") > F.col("scheduled_run")).select(
        "file_id", PERIOD, "kind", "scheduled_run", "arrived_at",
        (late_us.cast("double") / F.lit(3_600_000_000.0)).alias("hours_late"),
    )


def rank_link_candidates(link_rows: DataFrame) -> DataFrame:
    """Products sharing a web id in a month, ranked by ascending product_id.

    Numbered with ``positions``, so a web id shared by a huge number of
    products is ranked across many tasks rather than one.
    """
    pairs = (link_rows.where(F.col("product_id").isNotNull() & F.col("id_web").isNotNull())
             .select(PERIOD, "id_web", "product_id").distinct())
    ranked = positions(pairs, [PERIOD, "id_web"], ["product_id"], name="candidate_rank")
    counts = pairs.groupBy(PERIOD, "id_web").agg(F.count(F.lit(1)).cast("long").alias("candidates"))
    return ranked.join(counts, [PERIOD, "id_web"]).select(
        PERIOD, "id_web", "product_id", F.col("candidate_rank").cast("int").alias("candidate_rank"), "candidates")


def reconciliation_funnel(periods: DataFrame, stages: dict[str, DataFrame]) -> DataFrame:
    """Rows of each named stage per month, 0 where a stage has none."""
    out = periods
    for name, df in stages.items():
        out = out.join(df.groupBy(PERIOD).agg(F.count(F.lit(1)).alias(name)), PERIOD, "left")
    return out.select(PERIOD, *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in stages])


def raw_once(rows: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Each raw row once, narrowed to ``cols`` plus month and position."""
    return rows.select(PERIOD, *SOURCE_ORDER, *cols).distinct()
