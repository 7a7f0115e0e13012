-- with monthly stages
, products AS (
    SELECT DISTINCT period, file_id, src_row, sku, total_sales FROM web_rows
    WHERE sku IS NOT NULL AND post_type = 'product'
), kept AS (
    SELECT period, sku, total_sales AS kept_units FROM products
    QUALIFY row_number() OVER (PARTITION BY period, sku ORDER BY file_id, src_row) = 1
)
SELECT p.period, p.sku, count(*)::BIGINT AS product_rows, min(p.total_sales) AS min_units,
       max(p.total_sales) AS max_units, any_value(k.kept_units) AS kept_units
FROM products p JOIN kept k ON k.period = p.period AND k.sku = p.sku
GROUP BY p.period, p.sku
HAVING count(DISTINCT [p.total_sales]) >= 2
