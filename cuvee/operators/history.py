"""Comparisons across months: price and mapping changes, trends, lifecycles.

Per-product windows are safe here: a product has at most one row per month in
every clean or joined table, so a window over one product holds at most as many
rows as there are months.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuvee.functions import month_shift, null_safe_differs
from cuvee.operators.revenue import money_sum
from cuvee.operators.segmentation import PREMIUM
from cuvee.schemas import PERIOD


def _with_previous(df: DataFrame, key: str, value: str) -> DataFrame:
    """Attach the previous month (and value) in which the same key appears."""
    w = Window.partitionBy(key).orderBy(PERIOD)
    return (df.select(key, PERIOD, value)
            .withColumn("previous_period", F.lag(PERIOD).over(w))
            .withColumn(f"previous_{value}", F.lag(value).over(w)))


def price_changes(clean_erp: DataFrame) -> DataFrame:
    """ERP prices that changed since the previous month the product appeared."""
    hist = _with_previous(clean_erp, "product_id", "price")
    change = F.try_divide(F.col("price") - F.col("previous_price"), F.col("previous_price")) * 100
    return (
        hist.where(F.col("previous_period").isNotNull() & (F.col("price") != F.col("previous_price")))
        .select("product_id", PERIOD, "previous_period", "previous_price", "price",
                F.when(F.col("previous_price") != 0, change).alias("change_pct"))
    )


def sku_mapping_changes(clean_links: DataFrame) -> DataFrame:
    """Products whose web id changed since the previous month they appeared."""
    hist = _with_previous(clean_links, "product_id", "id_web")
    return (
        hist.where(F.col("previous_period").isNotNull() & null_safe_differs("id_web", "previous_id_web"))
        .select("product_id", PERIOD, "previous_period", "previous_id_web", "id_web")
    )


def revenue_trend(revenue: DataFrame) -> DataFrame:
    """Each product's revenue against the previous calendar month.

    An equi-join on (product, month - 1) rather than a window, so gaps in a
    product's months give NULL instead of comparing with an older month.
    """
    cur = revenue.select(PERIOD, "product_id", "ca_produit",
                         month_shift(PERIOD, -1).alias("previous_period"))
    prev = revenue.select(F.col(PERIOD).alias("previous_period"), "product_id",
                          F.col("ca_produit").alias("previous_ca"))
    return (
        cur.join(prev, ["previous_period", "product_id"], "left")
        .select(PERIOD, "product_id", "ca_produit", "previous_period", "previous_ca",
                (F.col("ca_produit") - F.col("previous_ca")).alias("delta"))
    )


def premium_membership_changes(segmented: DataFrame) -> DataFrame:
    """Products entering or leaving the premium list between consecutive months."""
    rows = segmented.where(F.col("segment").isNotNull()).select(PERIOD, "product_id", "segment")
    months = rows.select(PERIOD).distinct()
    comparable = (months.join(months.select(F.col(PERIOD).alias("_p")),
                              month_shift(F.col(PERIOD), -1) == F.col("_p"))
                  .select(PERIOD))
    cur = rows.join(F.broadcast(comparable), PERIOD, "left_semi")
    prev = rows.select(month_shift(PERIOD, 1).alias(PERIOD), "product_id",
                       F.col("segment").alias("previous_segment")) \
        .join(F.broadcast(comparable), PERIOD, "left_semi")
    both = cur.join(prev, [PERIOD, "product_id"], "full")
    now_premium = F.coalesce(F.col("segment") == PREMIUM, F.lit(False))
    was_premium = F.coalesce(F.col("previous_segment") == PREMIUM, F.lit(False))
    return (
        both.where(now_premium != was_premium)
        .select(PERIOD, "product_id",
                F.when(now_premium, F.lit("entered")).otherwise(F.lit("left")).alias("change"),
                "previous_segment", "segment")
    )


def product_lifecycle(revenue: DataFrame) -> DataFrame:
    """First and last month, months present, units and revenue per product."""
    return revenue.groupBy("product_id").agg(
        F.min(PERIOD).alias("first_period"),
        F.max(PERIOD).alias("last_period"),
        F.count_distinct(PERIOD).cast("long").alias("months_present"),
        F.coalesce(F.sum("total_sales"), F.lit(0)).cast("long").alias("total_units"),
        money_sum("ca_produit").alias("total_revenue"),
    )


def product_versions(joined: DataFrame, latest: str | None) -> DataFrame:
    """Each product's web id, name and price, and the months in which they stood together.

    ``latest`` is the last month of all; versions that reach it are current.  A version is a longest run of consecutive calendar months with equal values; a month
    without the product ends it.  Months are numbered, so that a run's month minus
    the product's row number in it stays the same.
    """
    values = ["sku", "nom_produit", "price"]
    months = F.substring(PERIOD, 1, 4).cast("int") * 12 + F.substring(PERIOD, 6, 2).cast("int")
    same = Window.partitionBy("product_id", *values).orderBy(PERIOD)
    runs = joined.select("product_id", PERIOD, *values).withColumn("_run", months - F.row_number().over(same))
    versions = runs.groupBy("product_id", *values, "_run").agg(
        F.min(PERIOD).alias("valid_from"), F.max(PERIOD).alias("valid_to"))
    number = F.row_number().over(Window.partitionBy("product_id").orderBy("valid_from"))
    return versions.select("product_id", number.alias("version"), "valid_from", "valid_to", *values,
                           (F.col("valid_to") == F.lit(latest)).alias("is_current"))


def _largest_gap(rows: DataFrame, value: str, name: str, months: Sequence[str]) -> DataFrame:
    """Per month, the largest difference between its share of rows up to any value and that of earlier months.

    Rows are counted per value and month first; a running count over the values then
    gives both shares.  Each month is compared at every value that it or an earlier month
    has, so the table has at most distinct values times months rows.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(PERIOD, F.col(value).alias("_value")).agg(
        F.count(F.lit(1)).alias("_n"))
    later = F.filter(F.array(*map(F.lit, months)).cast("array<string>"), lambda m: m >= F.col(PERIOD))
    seen = counts.withColumn("_month", F.explode(later)).groupBy("_month", "_value").agg(
        F.sum(F.when(F.col(PERIOD) == F.col("_month"), F.col("_n")).otherwise(0)).alias("_now"),
        F.sum(F.when(F.col(PERIOD) < F.col("_month"), F.col("_n")).otherwise(0)).alias("_before"))
    upto = Window.partitionBy("_month").orderBy("_value")
    sizes = seen.groupBy("_month").agg(F.sum("_now").alias("_all_now"), F.sum("_before").alias("_all_before"))
    shares = seen.select("_month", F.sum("_now").over(upto).alias("_now"), F.sum("_before").over(upto).alias("_before"))
    gap = F.abs(F.col("_now") / F.col("_all_now") - F.col("_before") / F.col("_all_before"))
    return (shares.join(F.broadcast(sizes), "_month").where("_all_now > 0 and _all_before > 0")
            .groupBy(F.col("_month").alias(PERIOD)).agg(F.max(gap).alias(name)))


def exceptional_months(revenue: DataFrame) -> DataFrame:
    """How far each month's prices and units stray from those of all earlier months, from 0 to 1."""
    sizes = revenue.groupBy(PERIOD).agg(F.count(F.lit(1)).alias("month_rows"))
    named = [r[PERIOD] for r in sizes.select(PERIOD).collect()]
    later = F.filter(F.array(*map(F.lit, named)).cast("array<string>"),
                     lambda m: (m > F.col(PERIOD)) | (m.isNotNull() & F.col(PERIOD).isNull()))
    history = (sizes.select(F.explode(later).alias(PERIOD), "month_rows")
               .groupBy(PERIOD).agg(F.sum("month_rows").alias("history_rows")))
    months = sizes.join(history, PERIOD)
    return (months.join(_largest_gap(revenue, "price", "price_gap", named), PERIOD, "left")
            .join(_largest_gap(revenue, "total_sales", "units_gap", named), PERIOD, "left")
            .select(PERIOD, "month_rows", "history_rows", "price_gap", "units_gap"))


def revenue_change_drivers(revenue: DataFrame) -> DataFrame:
    """Each month's change in revenue, split into prices, units, new and lost products.

    A product counts in a month when its units are known.  Old units at the price
    change plus the change in units at the new price make up the change of a product
    sold in both months, so the four parts add up exactly before rounding.  Months
    whose previous calendar month has no such rows are left out.
    """
    sold = revenue.where(F.col("total_sales").isNotNull()).select(
        PERIOD, "product_id", F.col("price").alias("_price"), F.col("total_sales").alias("_units"))
    months = sold.select(PERIOD).distinct()
    compared = months.join(months.select(month_shift(PERIOD, 1).alias(PERIOD)), PERIOD, "left_semi")
    before = sold.select(month_shift(PERIOD, 1).alias(PERIOD), "product_id",
                         F.col("_price").alias("_old_price"), F.col("_units").alias("_old_units"))
    both = (sold.join(before, [PERIOD, "product_id"], "full")
            .join(F.broadcast(compared), PERIOD, "left_semi"))
    amount, old_amount = F.col("_price") * F.col("_units"), F.col("_old_price") * F.col("_old_units")
    parts = {
        "revenue_change": F.coalesce(amount, F.lit(0.0)) - F.coalesce(old_amount, F.lit(0.0)),
        "price_effect": (F.col("_price") - F.col("_old_price")) * F.col("_old_units"),
        "volume_effect": F.col("_price") * (F.col("_units") - F.col("_old_units")),
        "new_products": F.when(F.col("_old_units").isNull(), amount),
        "lost_products": F.when(F.col("_units").isNull(), F.lit(0.0) - old_amount),
    }
    return both.groupBy(PERIOD).agg(
        *[F.coalesce(F.round(F.sum(part), 2), F.lit(0.0)).alias(name) for name, part in parts.items()])
