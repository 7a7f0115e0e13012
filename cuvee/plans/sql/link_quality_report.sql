-- with monthly stages
, pairs AS (
    SELECT DISTINCT period, id_web, product_id FROM link_rows
    WHERE product_id IS NOT NULL AND id_web IS NOT NULL
), shared AS (
    SELECT period, id_web FROM pairs GROUP BY period, id_web HAVING count(*) >= 2
), shared_counts AS (
    SELECT period, count(*) AS shared_id_web FROM shared GROUP BY period
), on_shared AS (
    SELECT p.period, count(DISTINCT p.product_id) AS products_on_shared
    FROM pairs p JOIN shared s ON s.period = p.period AND s.id_web = p.id_web
    GROUP BY p.period
), basic AS (
    SELECT period, count(*) AS rows,
           count(*) FILTER (WHERE product_id IS NULL) AS null_product_id,
           count(*) FILTER (WHERE id_web IS NULL) AS null_id_web,
           count(product_id) - count(DISTINCT product_id) AS duplicate_product_ids
    FROM link_rows GROUP BY period
)
SELECT b.period, b.rows::BIGINT AS rows, b.null_product_id::BIGINT AS null_product_id,
       b.null_id_web::BIGINT AS null_id_web, b.duplicate_product_ids::BIGINT AS duplicate_product_ids,
       coalesce(s.shared_id_web, 0)::BIGINT AS shared_id_web,
       coalesce(o.products_on_shared, 0)::BIGINT AS products_on_shared
FROM basic b LEFT JOIN shared_counts s ON s.period = b.period LEFT JOIN on_shared o ON o.period = b.period
