"""Reconciling ERP products with web products through the link sheet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.schemas import JOINED_COLUMNS, PERIOD

BY = (PERIOD,)


def bridge_join(erp: DataFrame, links: DataFrame, web: DataFrame, by: Sequence[str] = BY,
                web_extra: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """The seven-column joined table of a month: ERP values, web units.

    ERP rows meet link rows on ``product_id`` and link rows meet web rows on
    ``id_web = sku`` (exact text; NULL never matches), all within the same
    month.  Unmatched rows drop out.  Both joins are plain equi-joins: adaptive
    execution broadcasts a side measured small and otherwise sort-merges,
    splitting a skewed web id if one shows up.  Columns not needed downstream
    are pruned before the shuffles.  ``web_extra`` carries further web columns
    as ``(web column, output name)`` pairs after the seven.
    """
    by = list(by)
    e = erp.select(*by, "product_id", "price", "stock_quantity", "stock_status")
    link = links.select(*by, "product_id", F.col("id_web").alias("sku")).where(F.col("sku").isNotNull())
    extra = [F.col(src).alias(dst) for src, dst in web_extra]
    w = web.select(*by, "sku", F.col("post_title").alias("nom_produit"), "total_sales", *extra)
    joined = e.join(link, [*by, "product_id"], "inner").join(w, [*by, "sku"], "inner")
    return joined.select(*by, *JOINED_COLUMNS, *[dst for _, dst in web_extra])


def unmatched_web(clean_web: DataFrame, clean_links: DataFrame, joined: DataFrame,
                  by: Sequence[str] = BY) -> DataFrame:
    """Clean web products that found no ERP product, with the reason.

    ``no_link`` when no link row of the month names the sku, otherwise
    ``no_erp`` (the linked products have no clean ERP row that month).
    """
    by = list(by)
    missing = clean_web.select(*by, "sku", F.col("post_title").alias("nom_produit"), "total_sales") \
        .join(joined.select(*by, "sku"), [*by, "sku"], "left_anti")
    linked_skus = clean_links.where(F.col("id_web").isNotNull()) \
        .select(*by, F.col("id_web").alias("sku"), F.lit(True).alias("_linked")).distinct()
    return (
        missing.join(linked_skus, [*by, "sku"], "left")
        .withColumn("reason", F.when(F.col("_linked"), F.lit("no_erp")).otherwise(F.lit("no_link")))
        .select(*by, "sku", "nom_produit", "total_sales", "reason")
    )


def unmatched_erp(clean_erp: DataFrame, clean_links: DataFrame, clean_web: DataFrame,
                  joined: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """ERP products meant for online sale that are missing from the join.

    ``no_link_row`` when the product has no clean link row, ``null_id_web``
    when its link row has no web id, otherwise ``sku_not_on_web``.
    """
    by = list(by)
    online = clean_erp.where(F.col("onsale_web") == 1).select(*by, "product_id", "price") \
        .join(joined.select(*by, "product_id"), [*by, "product_id"], "left_anti")
    link = clean_links.select(*by, "product_id", "id_web", F.lit(True).alias("_has_link"))
    web_skus = clean_web.select(*by, F.col("sku").alias("id_web"), F.lit(True).alias("_on_web"))
    return (
        online.join(link, [*by, "product_id"], "left")
        .join(web_skus, [*by, "id_web"], "left")
        .withColumn(
            "reason",
            F.when(F.col("_has_link").isNull(), F.lit("no_link_row"))
            .when(F.col("id_web").isNull(), F.lit("null_id_web"))
            .otherwise(F.lit("sku_not_on_web")),
        )
        .select(*by, "product_id", "id_web", "price", "reason")
    )
