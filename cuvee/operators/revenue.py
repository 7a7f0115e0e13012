"""Revenue per product and totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuvee.functions import round_money
from cuvee.schemas import PERIOD, REVENUE_COLUMNS

BY = (PERIOD,)

# Money is summed as a decimal so the total does not depend on row order or
# partitioning; 38 digits leave room for any number of cents.
MONEY = "decimal(38,2)"


def line_amount(price: str | Column, qty: str | Column) -> Column:
    """Price times quantity, rounded to cents; NULL when either is NULL."""
    p = F.col(price) if isinstance(price, str) else price
    q = F.col(qty) if isinstance(qty, str) else qty
    return round_money(p * q, 2)


def product_revenue(joined: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """``ca_produit`` = price x units sold, rounded to cents; stock columns go.

    Products that sold nothing stay with 0; negative prices give negative
    revenue; a NULL unit count gives NULL revenue.
    """
    by = list(by)
    return joined.select(
        *by, "product_id", "sku", "nom_produit", "price", "total_sales",
        line_amount("price", "total_sales").alias("ca_produit"),
    ).select(*by, *REVENUE_COLUMNS)


def money_sum(c: str | Column) -> Column:
    """Exact sum of amounts, rounded to cents, 0 when there is nothing to add."""
    col = F.col(c) if isinstance(c, str) else c
    total = F.sum(col.cast(MONEY))
    return F.coalesce(F.round(total, 2), F.lit(0).cast(MONEY)).cast("double")


def total_revenue(revenue: DataFrame, by: Sequence[str] = BY, name: str = "chiffre_affaires_total") -> DataFrame:
    """The sum of non-NULL ``ca_produit`` per group, rounded to cents."""
    return revenue.groupBy(*by).agg(money_sum("ca_produit").alias(name))
