"""Next-month units forecast per product, for stock planning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuvee.functions import month_shift
from cuvee.schemas import PERIOD

# Months of history with which half of a product's trend is believed.
HALF_TREND_MONTHS = 6


def month_index(period: str | Column = PERIOD) -> Column:
    """Months since year 0 for a ``YYYY-MM`` period, so gaps count."""
    p = F.col(period) if isinstance(period, str) else period
    return F.substring(p, 1, 4).cast("int") * 12 + F.substring(p, 6, 2).cast("int") - 1


def shrunk_trend(mean: Column, trend: Column, months: Column) -> Column:
    """The mean moved towards the trend, the further the more months of history; never negative.

    Without a trend (one month of history) it is the mean.
    """
    moved = months / (months + HALF_TREND_MONTHS) * (trend - mean)
    return F.greatest(mean + F.coalesce(moved, F.lit(0.0)), F.lit(0.0))


def units_forecast(revenue: DataFrame, until: str | None = None) -> DataFrame:
    """Forecast every product's units for the month after ``until``.

    ``until`` defaults to the latest month of ``revenue``; only history up to
    it is used, so the same function backtests a held-out month.  Per
    product, a least-squares trend over its monthly units (months with a NULL
    count are skipped; missing months are not zeros) is evaluated at the next
    month and shrunk towards the product's mean, the more the shorter the
    history (see ``shrunk_trend``).  One grouped aggregate per product, so the work spreads with the
    number of products.
    """
    history = revenue.where(F.col("total_sales").isNotNull())
    if until is None:
        until = history.agg(F.max(PERIOD).alias("m")).collect()[0]["m"]
    history = history.where(F.col(PERIOD) <= F.lit(until))
    series = history.select("product_id", PERIOD, month_index().alias("t"),
                            F.col("total_sales").cast("double").alias("units"))
    fitted = series.groupBy("product_id").agg(
        F.count(F.lit(1)).cast("long").alias("months_observed"),
        F.max(PERIOD).alias("last_period"),
        F.avg("units").alias("mean_units"),
        F.regr_slope("units", "t").alias("trend_per_month"),
        F.regr_intercept("units", "t").alias("_intercept"),
    )
    next_t = month_index(F.lit(until)) + 1
    trend = F.col("_intercept") + F.col("trend_per_month") * next_t
    return fitted.select(
        "product_id", "last_period",
        month_shift(F.lit(until), 1).alias("forecast_period"),
        "months_observed", "mean_units", "trend_per_month",
        shrunk_trend(F.col("mean_units"), trend, F.col("months_observed")).alias("forecast_units"),
        F.when(F.col("trend_per_month").isNotNull(), F.lit("damped_trend")).otherwise(F.lit("mean")).alias("method"),
    )


def forecast_backtest(revenue: DataFrame) -> DataFrame:
    """Accuracy of ``units_forecast`` month by month, on months it did not see.

    For every product row of month M, the product is forecast from its rows
    of the months before M only, and compared with its actual units in M.
    A least-squares fit needs only additive sums (n, sum t, sum u, sum t*t,
    sum t*u), so each row's history is a running sum over the product's
    earlier months: one window per product (at most one row per month), no
    row is copied per target month.  Every row with any earlier month is scored.
    """
    t = (month_index() - F.lit(2000 * 12)).cast("double")
    series = (revenue.where(F.col("total_sales").isNotNull())
              .select("product_id", PERIOD, t.alias("t"), F.col("total_sales").cast("double").alias("u")))
    earlier = Window.partitionBy("product_id").orderBy(PERIOD).rowsBetween(Window.unboundedPreceding, -1)
    sums = series.select(
        "product_id", PERIOD, "t", "u",
        F.count(F.lit(1)).over(earlier).alias("_n"),
        F.sum("t").over(earlier).alias("_st"), F.sum("u").over(earlier).alias("_su"),
        F.sum(F.col("t") * F.col("t")).over(earlier).alias("_stt"),
        F.sum(F.col("t") * F.col("u")).over(earlier).alias("_stu"),
    ).where(F.col("_n") > 0)
    n, st, su, stt, stu = (F.col(c) for c in ("_n", "_st", "_su", "_stt", "_stu"))
    denominator = n * stt - st * st
    slope = F.when(denominator != 0, (n * stu - st * su) / denominator)
    mean = su / n
    trend = (su - slope * st) / n + slope * F.col("t")
    scored = sums.select(PERIOD, shrunk_trend(mean, trend, n).alias("f"), "u")
    return scored.groupBy(PERIOD).agg(
        F.count(F.lit(1)).cast("long").alias("products"),
        F.avg(F.abs(F.col("f") - F.col("u"))).alias("mae"),
        F.avg(F.col("f") - F.col("u")).alias("bias"),
        F.avg(F.abs(F.col("u"))).alias("mean_units"),
    )
