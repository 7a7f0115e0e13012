"""Comparing two views of the same months: whose revenue or segment differs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.functions import null_safe_differs
from cuvee.schemas import PERIOD


def compare_views(before: DataFrame, after: DataFrame, names: tuple[str, str],
                  only_before: str, only_after: str) -> DataFrame:
    """One row per month and product whose segmented rows differ between two views.

    ``change`` is ``only_before`` or ``only_after`` for a product that one view lacks, else
    'changed' (NULL equals NULL).  The views' ``ca_produit`` and ``segment`` are named
    after ``names``.
    """
    sides = [view.select(PERIOD, "product_id", F.col("ca_produit").alias(f"{name}_ca"),
                         F.col("segment").alias(f"{name}_segment"), F.lit(True).alias(f"_in_{name}"))
             for view, name in zip((before, after), names)]
    old, new = names
    change = (F.when(F.col(f"_in_{old}").isNull(), only_after)
              .when(F.col(f"_in_{new}").isNull(), only_before)
              .when(null_safe_differs(f"{old}_ca", f"{new}_ca")
                    | null_safe_differs(f"{old}_segment", f"{new}_segment"), "changed"))
    return (sides[0].join(sides[1], [PERIOD, "product_id"], "full").withColumn("change", change)
            .where(F.col("change").isNotNull())
            .select(PERIOD, "product_id", "change", f"{old}_ca", f"{old}_segment", f"{new}_ca", f"{new}_segment"))
