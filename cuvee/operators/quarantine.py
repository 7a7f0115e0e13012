"""Rows that cleaning removes, each with the reason, so nothing disappears silently."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.operators.cleaning import blank_row
from cuvee.operators.dedup import first_per_key
from cuvee.schemas import ERP_REQUIRED, PERIOD, PRODUCT_POST_TYPE, SOURCE_ORDER, WEB_DATA

LOCATOR = ("kind", "file_id", "src_row", PERIOD, "reason")


def _rejected(once: DataFrame, clean: DataFrame, kind: str, reason: F.Column) -> DataFrame:
    """Rows of ``once`` that are not in ``clean``, matched on source position.

    The anti-join is keyed by (file_id, src_row), which is unique per row, so
    it shuffles evenly whatever the distribution of product keys.
    """
    lost = once.join(clean.select(*SOURCE_ORDER), list(SOURCE_ORDER), "left_anti")
    return lost.select(F.lit(kind).alias("kind"), *SOURCE_ORDER, PERIOD, reason.alias("reason"))


def rejected_erp(erp_rows: DataFrame, clean_erp: DataFrame) -> DataFrame:
    once = erp_rows.select(PERIOD, *SOURCE_ORDER, *ERP_REQUIRED).distinct()
    others_missing = F.lit(False)
    for c in ERP_REQUIRED[1:]:
        others_missing = others_missing | F.col(c).isNull()
    reason = (
        F.when(F.col("product_id").isNull(), F.lit("missing_key"))
        .when(others_missing | F.isnan("price"), F.lit("missing_value"))
        .otherwise(F.lit("duplicate"))
    )
    return _rejected(once, clean_erp, "erp", reason)


def rejected_links(link_rows: DataFrame, clean_links: DataFrame) -> DataFrame:
    once = link_rows.select(PERIOD, *SOURCE_ORDER, "product_id").distinct()
    reason = F.when(F.col("product_id").isNull(), F.lit("missing_key")).otherwise(F.lit("duplicate"))
    return _rejected(once, clean_links, "link", reason)


def rejected_web(web_rows: DataFrame, clean_web: DataFrame) -> DataFrame:
    once = web_rows.select(PERIOD, *SOURCE_ORDER, "sku", "post_type",
                           blank_row(WEB_DATA).alias("_blank")).distinct()
    reason = (
        F.when(F.col("_blank"), F.lit("blank"))
        .when(F.col("sku").isNull(), F.lit("missing_key"))
        .when(F.col("post_type").isNull() | (F.col("post_type") != F.lit(PRODUCT_POST_TYPE)),
              F.lit("not_product"))
        .otherwise(F.lit("duplicate"))
    )
    return _rejected(once, clean_web, "web", reason)


def quarantined_rows(rows: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rejected raw rows with all their original columns and the reason.

    Copies of a row landed twice collapse to one by a top-1 per position.
    """
    located = rejected.select(*SOURCE_ORDER, "reason")
    full = rows.join(located, list(SOURCE_ORDER), "inner")
    return first_per_key(full, list(SOURCE_ORDER), [F.lit(0)])
