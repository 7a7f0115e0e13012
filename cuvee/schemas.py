"""Column names and declared types of the exports and of every result table."""

from __future__ import annotations

from pyspark.sql import types as T

# Source order of landed rows: a file and a 1-based row position in it.
SOURCE_ORDER = ("file_id", "src_row")
PERIOD = "period"
EXPORT_KINDS = ("erp", "link", "web")

# Columns an ERP row must carry to be usable.
ERP_REQUIRED = ("product_id", "onsale_web", "price", "stock_quantity", "stock_status")
ERP_DATA = ERP_REQUIRED
LINK_DATA = ("product_id", "id_web")

# The 28 data columns of the web shop's product export, in export order.
WEB_DATA = (
    "post_id", "post_author", "post_date", "post_date_gmt", "post_content",
    "post_title", "post_excerpt", "post_status", "comment_status", "ping_status",
    "post_password", "post_name", "post_modified", "post_modified_gmt",
    "post_parent", "guid", "menu_order", "post_type", "post_mime_type",
    "comment_count", "sku", "virtual", "downloadable", "regular_price",
    "stock_status", "total_sales", "average_rating", "rating_count",
)

# Post type of the rows that describe a sellable product (exact text).
PRODUCT_POST_TYPE = "product"

# The joined table: ERP values and web units, keyed by the ERP product.
JOINED_COLUMNS = ("product_id", "sku", "nom_produit", "price", "stock_quantity",
                  "stock_status", "total_sales")
REVENUE_COLUMNS = ("product_id", "sku", "nom_produit", "price", "total_sales", "ca_produit")
SEGMENT_COLUMNS = REVENUE_COLUMNS + ("z_score",)

ERP_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("src_row", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("onsale_web", T.IntegerType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("stock_quantity", T.LongType()),
    T.StructField("stock_status", T.StringType()),
])

LINK_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("src_row", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("id_web", T.StringType()),
])

_WEB_TYPES = {
    "post_id": T.LongType(), "post_author": T.LongType(),
    "post_date": T.TimestampNTZType(), "post_date_gmt": T.TimestampNTZType(),
    "post_modified": T.TimestampNTZType(), "post_modified_gmt": T.TimestampNTZType(),
    "post_parent": T.LongType(), "menu_order": T.IntegerType(),
    "comment_count": T.LongType(), "total_sales": T.LongType(),
    "average_rating": T.DoubleType(), "rating_count": T.LongType(),
}

WEB_SCHEMA = T.StructType(
    [T.StructField("file_id", T.LongType()), T.StructField("src_row", T.LongType())]
    + [T.StructField(c, _WEB_TYPES.get(c, T.StringType())) for c in WEB_DATA]
)

# Declared types of the published tables.
PUBLISHED_SCHEMA = T.StructType([
    T.StructField("period", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("sku", T.StringType()),
    T.StructField("nom_produit", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("total_sales", T.LongType()),
    T.StructField("ca_produit", T.DoubleType()),
    T.StructField("z_score", T.DoubleType()),
])

# Every gate returns rows of this shape.
CHECK_SCHEMA = T.StructType([
    T.StructField("period", T.StringType()),
    T.StructField("check", T.StringType()),
    T.StructField("subject", T.StringType()),
    T.StructField("observed", T.DoubleType()),
    T.StructField("expected", T.DoubleType()),
    T.StructField("passed", T.BooleanType()),
])
