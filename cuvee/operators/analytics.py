"""Monthly reports over the reconciled products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.functions import null_safe_differs, parse_decimal_text
from cuvee.operators.dedup import top_per_key
from cuvee.operators.revenue import MONEY, MONEY, line_amount, money_sum
from cuvee.schemas import PERIOD, REVENUE_COLUMNS

# Web list prices within half a cent of the ERP price count as equal.
PRICE_MATCH_TOLERANCE = 0.005
# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.005
# Rank accuracy of the quantile sketch: error at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10_000


def top_revenue(revenue: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-revenue products of each month (ties by product_id).

    ``row_number() <= k`` gets a partial top-k before the shuffle.
    """
    ranked = top_per_key(revenue.where(F.col("ca_produit").isNotNull()), [PERIOD],
                         [F.desc("ca_produit"), F.asc("product_id")], k, "rank")
    return ranked.select(PERIOD, F.col("rank").cast("int").alias("rank"), *REVENUE_COLUMNS)


def unsold(joined: DataFrame) -> DataFrame:
    """Joined products with zero units sold (NULL is not zero)."""
    return joined.where(F.col("total_sales") == 0).select(
        PERIOD, "product_id", "sku", "nom_produit", "price", "stock_quantity", "stock_status")


def stock_status_summary(joined: DataFrame) -> DataFrame:
    """Products, units and revenue per month and ERP stock status."""
    return joined.groupBy(PERIOD, "stock_status").agg(
        F.count(F.lit(1)).cast("long").alias("products"),
        F.coalesce(F.sum("total_sales"), F.lit(0)).cast("long").alias("units"),
        money_sum(line_amount("price", "total_sales")).alias("revenue"),
    )


def stock_value(clean_erp: DataFrame) -> DataFrame:
    """Products, bottles and stock value at ERP prices per month and status."""
    value = F.sum((F.col("price") * F.col("stock_quantity")).cast("decimal(38,6)"))
    return clean_erp.groupBy(PERIOD, "stock_status").agg(
        F.count(F.lit(1)).cast("long").alias("products"),
        F.sum("stock_quantity").cast("long").alias("bottles"),
        F.round(value, 2).cast(MONEY).cast("double").alias("stock_value"),
    )


def stock_mismatch(joined_with_web: DataFrame) -> DataFrame:
    """Joined rows whose ERP stock status differs from the web stock flag."""
    return joined_with_web.where(null_safe_differs("stock_status", "web_stock_status")).select(
        PERIOD, "product_id", "sku", "stock_quantity",
        F.col("stock_status").alias("erp_stock_status"), "web_stock_status")


def price_mismatch(joined_with_web: DataFrame, tol: float = PRICE_MATCH_TOLERANCE) -> DataFrame:
    """Joined rows whose web list price differs from the ERP price."""
    parsed = joined_with_web.withColumn("web_price", parse_decimal_text("regular_price"))
    return parsed.where(F.col("web_price").isNotNull()
                        & (F.abs(F.col("web_price") - F.col("price")) > tol)).select(
        PERIOD, "product_id", "sku", "price", "regular_price", "web_price",
        (F.col("web_price") - F.col("price")).alias("difference"))


def approx_distinct_skus(web_rows: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct skus per month, all rows and product rows.

    HyperLogLog++ sketches merge across tasks, so memory per month is fixed
    whatever the number of rows.
    """
    product = F.col("post_type") == F.lit("product")
    return (
        web_rows.where(F.col("sku").isNotNull()).groupBy(PERIOD).agg(
            F.approx_count_distinct("sku", rsd).cast("double").alias("approx_skus"),
            F.approx_count_distinct(F.when(product, F.col("sku")), rsd).cast("double")
            .alias("approx_product_skus"),
        )
    )


def approx_price_quantiles(revenue: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of joined prices per month."""
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy)
    return revenue.groupBy(PERIOD).agg(q.alias("_q")).select(
        PERIOD, F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def dashboard_summary(segmented: DataFrame) -> DataFrame:
    """Products, units and revenue per month, quarter, year and overall, by segment and in total.

    A product counts once per bucket, however many of its months sold it.  Rows are
    first summed per bucket, segment and product, which keeps the overall bucket from
    landing in one task.
    """
    year, quarter = F.substring(PERIOD, 1, 4), F.ceil(F.substring(PERIOD, 6, 2).cast("int") / 3).cast("string")
    buckets = {"month": F.col(PERIOD), "quarter": F.concat(year, F.lit("-Q"), quarter), "year": year, "all": F.lit("all")}
    spans = F.explode(F.array(*[F.struct(F.lit(grain).alias("grain"), bucket.alias("bucket"))
                                for grain, bucket in buckets.items()])).alias("_span")
    months = segmented.select(PERIOD).distinct().select(spans).groupBy("_span").agg(
        F.count(F.lit(1)).alias("published_months"))
    rows = segmented.select(spans, F.array("segment", F.lit("all")).alias("_segments"), "product_id", "total_sales",
                            F.col("ca_produit").cast(MONEY).alias("_amount"))
    products = rows.withColumn("segment", F.explode("_segments")).groupBy("_span", "segment", "product_id").agg(
        F.sum("total_sales").alias("_units"), F.sum("_amount").alias("_amount"))
    totals = products.where(F.col("segment").isNotNull()).groupBy("_span", "segment").agg(
        F.count(F.lit(1)).alias("products"), F.coalesce(F.sum("_units"), F.lit(0)).alias("units"),
        F.coalesce(F.sum("_amount").cast("double"), F.lit(0.0)).alias("revenue"))
    return totals.join(months, "_span").select(
        "_span.grain", "_span.bucket", "segment", "published_months", "products", "units", "revenue")
