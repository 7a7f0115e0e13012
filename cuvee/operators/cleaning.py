"""Cleaning of the three exports: required values, row types, one row per key.

Each cleaner takes rows that already carry their month (``period``) and keeps,
per month and key, the first usable row in source order.  Filters come before
deduplication, so an incomplete or non-product first copy never hides the
usable one after it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.functions import nan_to_null
from cuvee.operators.dedup import first_per_key
from cuvee.schemas import (
    ERP_REQUIRED,
    PERIOD,
    PRODUCT_POST_TYPE,
    SOURCE_ORDER,
    WEB_DATA,
)

BY = (PERIOD,)


def drop_incomplete(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Rows with a value in every listed column."""
    return df.dropna(how="any", subset=list(required))


def clean_erp(erp: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """One usable ERP row per (month, product_id), the first in source order.

    A NaN price counts as missing.  Negative or zero prices, products not on
    sale and odd stock status text are kept as given.
    """
    usable = drop_incomplete(erp.withColumn("price", nan_to_null("price")), ERP_REQUIRED)
    return first_per_key(usable, [*by, "product_id"], SOURCE_ORDER)


def clean_links(links: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """One link row per (month, product_id), the first in source order.

    ``id_web`` is kept exactly as given: NULL, trailing spaces and a web id
    shared by several products all stay, as the monthly run expects.
    """
    return first_per_key(drop_incomplete(links, ["product_id"]), [*by, "product_id"], SOURCE_ORDER)


def clean_links_strict(links: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """One-to-one links: no NULL web id, one row per product and per web id.

    Over rows with both ids, a row survives when it is the first of its product
    in source order and also the first of its web id by ascending product_id
    (then source order).  Both rankings see the same rows; a product whose first
    web id is taken by a smaller product disappears rather than falling back
    to a later row.  Each ranking is a top-1 per key, and the survivors of
    both are matched on their source position.
    """
    both = drop_incomplete(links, ["product_id", "id_web"]).distinct()
    first_of_product = first_per_key(both, [*by, "product_id"], SOURCE_ORDER)
    first_of_web_id = first_per_key(both, [*by, "id_web"], ["product_id", *SOURCE_ORDER])
    return first_of_product.join(
        first_of_web_id.select(*by, *SOURCE_ORDER), [*by, *SOURCE_ORDER], "left_semi"
    )


def is_product_row() -> F.Column:
    """A web row that describes a product and has a sku (exact text)."""
    return F.col("sku").isNotNull() & (F.col("post_type") == F.lit(PRODUCT_POST_TYPE))


def clean_web(web: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """One product row per (month, sku), the first in source order.

    Attachments, variations, mis-typed post types and rows without sku go
    first; a NULL ``total_sales`` is kept (the not-null gate reports it).  All
    columns pass through unchanged.
    """
    return first_per_key(web.where(is_product_row()), [*by, "sku"], SOURCE_ORDER)


def blank_row(data_columns: Sequence[str] = WEB_DATA) -> F.Column:
    """True when every listed data column is NULL (an empty string is a value)."""
    cond = F.lit(True)
    for c in data_columns:
        cond = cond & F.col(c).isNull()
    return cond


def drop_blank_rows(df: DataFrame, data_columns: Sequence[str] = WEB_DATA) -> DataFrame:
    """Rows that carry at least one value in their data columns."""
    return df.where(~blank_row(data_columns))
