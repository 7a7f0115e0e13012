"""Price statistics, z-scores and the premium / ordinary split."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuvee.functions import standardize
from cuvee.operators.revenue import money_sum
from cuvee.schemas import PERIOD

BY = (PERIOD,)

PREMIUM = "premium"
ORDINARY = "ordinary"

# A product is premium when its price z-score exceeds this value.
PREMIUM_THRESHOLD = 2.0
# z is compared after rounding to this many decimals, so that a z of exactly
# 2 is ordinary whatever the order in which floating-point sums were added.
Z_COMPARE_SCALE = 9


def price_stats(df: DataFrame, col: str = "price", by: Sequence[str] = BY) -> DataFrame:
    """Count, mean, sample deviation (n - 1), min and max of ``col`` per group.

    One aggregate with a map-side partial step; the result has one row per
    group.
    """
    c = F.col(col)
    return df.groupBy(*by).agg(
        F.count(c).alias("n"),
        F.avg(c).alias("mean_price"),
        F.stddev_samp(c).alias("sd_price"),
        F.min(c).alias("min_price"),
        F.max(c).alias("max_price"),
    )


def has_spread(stats: DataFrame) -> Column:
    """At least two values and not all equal, so a z-score exists."""
    return (F.col("n") >= 2) & (F.col("min_price") < F.col("max_price"))


def attach_stats(df: DataFrame, stats: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Make per-group statistics available on every row.

    The statistics have one row per group; grouped by month that is a handful
    of rows whatever the data volume, so it is broadcast instead of moving the
    big side.  (A window over the month would put a whole month in one task.)
    Other groups may be many, so Spark picks the join from their measured size.
    """
    by = list(by)
    if not by:
        # Whole-table statistics: one row, joined on a constant key so the
        # plan stays an equi-join.
        key = "_whole_table"
        return (df.withColumn(key, F.lit(0))
                .join(F.broadcast(stats.withColumn(key, F.lit(0))), key, "left").drop(key))
    return df.join(F.broadcast(stats) if by == [PERIOD] else stats, by, "left")


def zscore(df: DataFrame, col: str = "price", by: Sequence[str] = BY) -> DataFrame:
    """Add the unrounded ``z_score`` of ``col`` within its group.

    Every row counts in the population, sold or not.  The score is NULL for the
    whole group when it has fewer than two rows or a single distinct value.
    """
    stats = price_stats(df, col, by)
    scored = attach_stats(df, stats, by)
    z = F.when(has_spread(scored), standardize(col, "mean_price", "sd_price"))
    return scored.withColumn("z_score", z).select(*df.columns, "z_score")


def segment_label(z: str | Column = "z_score", threshold: float = PREMIUM_THRESHOLD) -> Column:
    """'premium' above the threshold, 'ordinary' at or below it, NULL without z."""
    zc = F.col(z) if isinstance(z, str) else z
    rounded = F.round(zc, Z_COMPARE_SCALE)
    return (
        F.when(zc.isNull(), F.lit(None).cast("string"))
        .when(rounded > F.lit(threshold), F.lit(PREMIUM))
        .otherwise(F.lit(ORDINARY))
    )


def segment(scored: DataFrame, threshold: float = PREMIUM_THRESHOLD) -> DataFrame:
    """Label every scored row; one-sided, so very cheap products are ordinary."""
    return scored.withColumn("segment", segment_label("z_score", threshold))


def split_segments(segmented: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The premium rows and the ordinary rows; rows without z are in neither."""
    return (segmented.where(F.col("segment") == PREMIUM),
            segmented.where(F.col("segment") == ORDINARY))


def segment_summary(segmented: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Size, mean price, sample deviation and revenue of each segment."""
    return (
        segmented.where(F.col("segment").isNotNull())
        .groupBy(*by, "segment")
        .agg(
            F.count(F.lit(1)).alias("products"),
            F.avg("price").alias("mean_price"),
            F.stddev_samp("price").alias("sd_price"),
            money_sum("ca_produit").alias("revenue"),
        )
    )


# Months pooled by the history-smoothed threshold: the month and the two before.
HISTORY_MONTHS = 3


def pooled_month_stats(revenue: DataFrame, months: int = HISTORY_MONTHS) -> DataFrame:
    """Mean and sample deviation of prices pooled over each month and its predecessors.

    Each month's (count, mean, sum of squared deviations) is computed once,
    then contributed to itself and the ``months - 1`` following calendar
    months; pooled values combine them exactly (the parallel variance
    formula), so no month's rows are ever gathered together.  The tables here
    have one row per month and contribution.
    """
    per_month = revenue.groupBy(PERIOD).agg(
        F.count("price").alias("_n"), F.avg("price").alias("_mean"),
        (F.var_samp("price") * (F.count("price") - 1)).alias("_m2"))
    per_month = per_month.withColumn("_m2", F.coalesce("_m2", F.lit(0.0)))
    shifted = per_month.select(
        F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("_lag"), PERIOD, "_n", "_mean", "_m2"
    ).withColumn("target", month_offset(PERIOD, F.col("_lag")))
    pooled_mean = shifted.groupBy("target").agg(
        F.sum("_n").alias("history_rows"), F.count(F.lit(1)).alias("history_months"),
        (F.sum(F.col("_n") * F.col("_mean")) / F.sum("_n")).alias("smoothed_mean"))
    m2 = (shifted.join(pooled_mean, "target")
          .groupBy("target").agg(F.sum(F.col("_m2") + F.col("_n") * F.pow(F.col("_mean") - F.col("smoothed_mean"), 2))
                                 .alias("_pooled_m2")))
    return (pooled_mean.join(m2, "target")
            .select(F.col("target").alias(PERIOD), "history_months", F.col("history_rows").cast("long"),
                    "smoothed_mean",
                    F.when(F.col("history_rows") >= 2,
                           F.sqrt(F.col("_pooled_m2") / (F.col("history_rows") - 1))).alias("smoothed_sd")))


def month_offset(period: str | Column, months: Column) -> Column:
    """``YYYY-MM`` period shifted by a column of months."""
    p = F.col(period) if isinstance(period, str) else period
    first_day = F.to_date(F.concat(p, F.lit("-01")), "yyyy-MM-dd")
    return F.date_format(F.add_months(first_day, months), "yyyy-MM")


def premium_with_history(segmented: DataFrame, months: int = HISTORY_MONTHS,
                         threshold: float = PREMIUM_THRESHOLD) -> DataFrame:
    """Premium segmentation against prices pooled over recent months.

    A product's smoothed z-score compares its price with the joined prices of
    its month and the ``months - 1`` calendar months before it, which keeps
    the premium list from jumping when one month's catalogue is unusual.  The
    monthly z-score and segment are kept beside the smoothed ones.
    """
    stats = pooled_month_stats(segmented, months)
    scored = segmented.join(F.broadcast(stats), PERIOD, "left")
    spread = (F.col("history_rows") >= 2) & (F.col("smoothed_sd") > 0)
    z = F.when(spread, standardize("price", "smoothed_mean", "smoothed_sd"))
    return scored.withColumn("smoothed_z", z).select(
        PERIOD, "product_id", "sku", "nom_produit", "price", "z_score", "segment",
        "history_months", "history_rows", "smoothed_mean", "smoothed_sd", "smoothed_z",
        segment_label("smoothed_z", threshold).alias("smoothed_segment"))
