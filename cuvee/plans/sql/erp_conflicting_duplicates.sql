-- with monthly stages
, keyed AS (SELECT * FROM erp_rows WHERE product_id IS NOT NULL),
first_rows AS (
    SELECT period, product_id, CASE WHEN NOT isnan(price) THEN price END AS first_price
    FROM keyed
    QUALIFY row_number() OVER (PARTITION BY period, product_id ORDER BY file_id, src_row) = 1
)
SELECT k.period, k.product_id, count(*)::BIGINT AS copies,
       count(DISTINCT CASE WHEN NOT isnan(k.price) THEN k.price END)::BIGINT AS distinct_prices,
       any_value(f.first_price) AS first_price
FROM keyed k JOIN first_rows f ON f.period = k.period AND f.product_id = k.product_id
GROUP BY k.period, k.product_id
HAVING count(DISTINCT [k.onsale_web::VARCHAR, k.price::VARCHAR, k.stock_quantity::VARCHAR, k.stock_status]) >= 2
