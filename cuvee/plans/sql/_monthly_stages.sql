-- Stages of the monthly reconciliation, restated in DuckDB SQL.
-- Job statements that start with "-- with monthly stages" are appended to this
-- WITH list; the others stand alone.
WITH
erp_rows AS (
    SELECT DISTINCT f.period, e.file_id, e.src_row, e.product_id, e.onsale_web, e.price,
           e.stock_quantity, e.stock_status
    FROM erp_export e JOIN export_files f ON e.file_id = f.file_id
),
link_rows AS (
    SELECT DISTINCT f.period, l.file_id, l.src_row, l.product_id, l.id_web
    FROM link_export l JOIN export_files f ON l.file_id = f.file_id
),
web_rows AS (
    SELECT f.period, w.*
    FROM web_export w JOIN export_files f ON w.file_id = f.file_id
),
complete_months AS (
    SELECT period FROM export_files
    WHERE kind IN ('erp', 'link', 'web')
    GROUP BY period HAVING count(DISTINCT kind) = 3
),
clean_erp AS (
    SELECT * FROM erp_rows
    WHERE product_id IS NOT NULL AND onsale_web IS NOT NULL AND price IS NOT NULL
      AND NOT isnan(price) AND stock_quantity IS NOT NULL AND stock_status IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY period, product_id ORDER BY file_id, src_row) = 1
),
clean_link AS (
    SELECT * FROM link_rows
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY period, product_id ORDER BY file_id, src_row) = 1
),
clean_web AS (
    SELECT * FROM web_rows
    WHERE sku IS NOT NULL AND post_type = 'product'
    QUALIFY row_number() OVER (PARTITION BY period, sku ORDER BY file_id, src_row) = 1
),
joined AS (
    SELECT e.period, e.product_id, w.sku, w.post_title AS nom_produit, e.price,
           e.stock_quantity, e.stock_status, w.total_sales
    FROM clean_erp e
    JOIN clean_link l ON l.period = e.period AND l.product_id = e.product_id
    JOIN clean_web w ON w.period = l.period AND w.sku = l.id_web
),
revenue AS (
    SELECT period, product_id, sku, nom_produit, price, total_sales,
           round(price * total_sales, 2) AS ca_produit
    FROM joined
),
price_stats AS (
    SELECT period, count(price) AS n, avg(price) AS mean_price, stddev_samp(price) AS sd_price,
           min(price) AS lo, max(price) AS hi
    FROM revenue GROUP BY period
),
scored AS (
    SELECT r.period, r.product_id, r.sku, r.nom_produit, r.price, r.total_sales, r.ca_produit,
           CASE WHEN s.n >= 2 AND s.lo < s.hi THEN (r.price - s.mean_price) / s.sd_price END AS z_score
    FROM revenue r JOIN price_stats s ON s.period = r.period
),
segmented AS (
    SELECT *,
           CASE WHEN z_score IS NULL THEN NULL
                WHEN round(z_score, 9) > 2 THEN 'premium'
                ELSE 'ordinary' END AS segment
    FROM scored
)
