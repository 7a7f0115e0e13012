"""Comparing a stored table with the rows it should hold, key by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuvee.functions import null_safe_differs
from cuvee.schemas import PERIOD

KEY = (PERIOD, "product_id")
# Fractional numbers further apart than this differ.
TOLERANCE = 1e-6


def _differs(stored: Column, expected: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        one_missing = stored.isNull() != expected.isNull()
        return one_missing | F.coalesce(F.abs(stored - expected) > TOLERANCE, F.lit(False))
    return null_safe_differs(stored, expected)


def audit_table(stored: DataFrame, expected: DataFrame, key: Sequence[str] = KEY,
                amount: str = "ca_produit") -> DataFrame:
    """Keys whose stored rows differ from the expected ones, and how.

    ``expected`` has one row per key.  ``issue`` is 'missing' (expected, not stored),
    'stale' (stored, not expected), 'repeated' (expected, stored more than once) or
    'changed' (stored once, with another value in some column).  Stored rows are counted
    per key before the join, so a key stored very often is no burden.  A NULL key matches
    a NULL key.  ``amount`` is shown from both sides; of repeated rows, the smallest.
    """
    values = [f for f in expected.schema.fields if f.name not in key]
    held = stored.groupBy(*[F.col(k).alias(f"_{k}") for k in key]).agg(
        F.count(F.lit(1)).alias("stored_rows"), *[F.min(f.name).alias(f"_{f.name}") for f in values])
    wanted = expected.withColumn("_expected", F.lit(True))
    same_key = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in key]
    changed = F.lit(False)
    for f in values:
        changed = changed | _differs(F.col(f"_{f.name}"), F.col(f.name), f.dataType)
    issue = (F.when(F.col("stored_rows").isNull(), "missing")
             .when(F.col("_expected").isNull(), "stale")
             .when(F.col("stored_rows") > 1, "repeated")
             .when(changed, "changed"))
    compared = wanted.join(held, same_key, "full").withColumn("issue", issue).where(F.col("issue").isNotNull())
    in_store = F.col("_expected").isNull()
    return compared.select(
        *[F.when(in_store, F.col(f"_{k}")).otherwise(F.col(k)).alias(k) for k in key], "issue",
        F.coalesce("stored_rows", F.lit(0)).cast("long").alias("stored_rows"),
        F.col(amount).alias("expected_ca"), F.col(f"_{amount}").alias("stored_ca"))
