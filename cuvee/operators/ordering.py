"""Sorting and numbering rows within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuvee.session import stage_table


def _sort_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def positions(df: DataFrame, group: Sequence[str], order: Sequence[str | Column],
              name: str = "position", num_partitions: int | None = None) -> DataFrame:
    """Number rows 1..n within each group, in ``order``.

    ``order`` must make rows unique within a group.  A window over the group
    would put a whole group in one task; instead rows are range-partitioned on
    (group, order), so a large group is split across partitions, and numbered
    within each (partition, group) piece.  A group can only continue from an
    earlier partition if it is the first group of its partition, so offsets
    are needed for at most one group per partition: that table has a proven
    bound of a few rows per partition and is broadcast.
    """
    group = list(group)
    keys = [F.col(c) for c in group] + [_sort_col(c) for c in order]
    parts = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
    # Range bounds are sampled and the row ids depend on the sort, so the
    # numbered layout is written once; every later step reads the same rows.
    marked = stage_table(
        ordered.withColumn("_pid", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id()),
        "positions",
    )
    local = marked.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid", *group).orderBy("_row")))

    first_rows = marked.groupBy("_pid").agg(F.min("_row").alias("_row"))
    edge_groups = marked.join(F.broadcast(first_rows), ["_pid", "_row"]).select(*group).distinct()
    edge_rows = marked.join(F.broadcast(edge_groups), _null_safe_on(marked, edge_groups, group), "left_semi")
    edge_counts = edge_rows.groupBy("_pid", *group).agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = edge_counts.select(
        "_pid", *group, F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"))

    on = _null_safe_on(local, offsets, ["_pid", *group])
    numbered = local.join(F.broadcast(offsets), on, "left")
    return numbered.select(
        *[local[c] for c in df.columns],
        (local["_local"] + F.coalesce(offsets["_offset"], F.lit(0))).cast("long").alias(name),
    )
