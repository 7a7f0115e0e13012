"""Completing link sheets: a product's last known web id stands in for a missing one.

Some months' link sheets lack web ids of products that are sold online, or never
arrived.  The web id that a product had in the latest earlier month, however long ago,
is used where the month's web export has that sku and no other product uses it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuvee.operators.dedup import first_per_key
from cuvee.operators.revenue import line_amount
from cuvee.schemas import PERIOD


def carried_links(clean_erp: DataFrame, clean_links: DataFrame) -> DataFrame:
    """(period, product_id, price, id_web, link_period) of ERP products without a web id of their own.

    ``id_web`` is the product's web id in ``link_period``, its latest earlier month that
    has one.  Products that never had one before are left out.  The window runs over
    one product, which has at most one row a month.
    """
    known = clean_links.where(F.col("id_web").isNotNull()).select(PERIOD, "product_id", "id_web")
    products = clean_erp.select(PERIOD, "product_id", "price", F.lit(True).alias("_in_erp"))
    months = products.join(known, [PERIOD, "product_id"], "full")
    link = F.when(F.col("id_web").isNotNull(), F.struct(F.col(PERIOD).alias("link_period"), "id_web"))
    earlier = Window.partitionBy("product_id").orderBy(PERIOD).rowsBetween(Window.unboundedPreceding, -1)
    return (months.withColumn("_last", F.last(link, ignorenulls=True).over(earlier))
            .where(F.col("_in_erp") & F.col("id_web").isNull() & F.col("_last").isNotNull())
            .select(PERIOD, "product_id", "price", "_last.id_web", "_last.link_period"))


def recovered_products(clean_erp: DataFrame, clean_links: DataFrame, clean_web: DataFrame,
                       joined: DataFrame) -> DataFrame:
    """Products that join again through their last known web id, with their revenue.

    A sku that a joined product uses is not taken; of several products that would take
    one sku, the smallest ``product_id`` does.
    """
    web = clean_web.select(PERIOD, "sku", F.col("post_title").alias("nom_produit"), "total_sales")
    carried = carried_links(clean_erp, clean_links).withColumnRenamed("id_web", "sku")
    free = carried.join(web, [PERIOD, "sku"]).join(joined.select(PERIOD, "sku"), [PERIOD, "sku"], "left_anti")
    return first_per_key(free, [PERIOD, "sku"], ["product_id"]).select(
        PERIOD, "product_id", "sku", "link_period", "nom_produit", "price", "total_sales",
        line_amount("price", "total_sales").alias("ca_produit"))


def completed_links(clean_links: DataFrame, recovered: DataFrame) -> DataFrame:
    """Each month's link sheet with the recovered web ids filled in.

    One row per month and product, also for recovered products that the sheet lacks.
    ``link_period`` names the month that a filled-in id came from; it is NULL elsewhere.
    """
    found = recovered.select(PERIOD, "product_id", "sku", "link_period")
    return clean_links.select(PERIOD, "product_id", "id_web").join(found, [PERIOD, "product_id"], "full").select(
        PERIOD, "product_id", F.coalesce("id_web", "sku").alias("id_web"), "link_period")
