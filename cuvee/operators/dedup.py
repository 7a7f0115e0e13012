"""Keeping one row per key, and counting the rows beyond the first."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "_rank_in_key"


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """The first whole row of each key under an explicit, repeatable order.

    ``row_number() = 1`` over a keyed window lets Spark insert a partial
    group limit before the shuffle: every map task keeps at most one row per
    key, so a key that holds a third of the rows ships one row per task, not a
    third of the table, to a single reducer.
    """
    window = Window.partitionBy(*keys).orderBy(*_cols(order_by))
    return (
        df.withColumn(_RANK, F.row_number().over(window))
        .where(F.col(_RANK) == 1)
        .drop(_RANK)
    )


def top_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column],
                k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each key, numbered 1..k in ``rank_col``."""
    window = Window.partitionBy(*keys).orderBy(*_cols(order_by))
    return df.withColumn(rank_col, F.row_number().over(window)).where(F.col(rank_col) <= k)


def surplus_by_group(df: DataFrame, group: Sequence[str], key: str | Column) -> DataFrame:
    """Rows minus distinct key values per group, NULL counting as one value.

    Counted as a two-level aggregate (group and key, then group), each with a
    map-side partial step, instead of a distinct count that drops NULL.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    per_key = (
        df.select(*group, key_col.alias("_key"))
        .groupBy(*group, "_key")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return per_key.groupBy(*group).agg(
        F.sum("_n").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_keys"),
    ).withColumn("surplus", F.col("rows") - F.col("distinct_keys"))
