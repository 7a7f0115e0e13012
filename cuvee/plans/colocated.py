"""Clean tables stored so that the monthly join needs no shuffle.

Jobs that join the same clean months again and again each pay for moving both sides by
key.  Stored in buckets by month and sku, the ERP products with their web ids and the web
products meet where they lie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.plans.monthly import MonthlyClose
from cuvee.schemas import JOINED_COLUMNS, PERIOD

JOIN_KEY = (PERIOD, "sku")
LINKED_ERP, WEB_PRODUCTS = "linked_erp", "web_products"


def write_colocated(plan: MonthlyClose, database: str, location: str, buckets: int) -> None:
    """Replace the two tables of ``database``, each in ``buckets`` files sorted by month and sku.

    A bucket is read by one task: about one for each 128 MB of the web products.  ERP
    products without a web id can't be joined and are left out.
    """
    linked = plan.clean_erp.select(PERIOD, "product_id", "price", "stock_quantity", "stock_status").join(
        plan.clean_link.select(PERIOD, "product_id", F.col("id_web").alias("sku")).where(F.col("sku").isNotNull()),
        [PERIOD, "product_id"])
    web = plan.clean_web.select(*JOIN_KEY, F.col("post_title").alias("nom_produit"), "total_sales")
    plan.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, rows in ((LINKED_ERP, linked), (WEB_PRODUCTS, web)):
        (rows.repartition(buckets, *JOIN_KEY).write.mode("overwrite").bucketBy(buckets, *JOIN_KEY).sortBy(*JOIN_KEY)
         .option("path", f"{location.rstrip('/')}/{name}").saveAsTable(f"{database}.{name}"))


def join_colocated(spark: SparkSession, database: str) -> DataFrame:
    """The joined table of all stored months, each bucket joined in place."""
    linked, web = (spark.table(f"{database}.{name}") for name in (LINKED_ERP, WEB_PRODUCTS))
    return linked.join(web.hint("merge"), list(JOIN_KEY)).select(PERIOD, *JOINED_COLUMNS)
