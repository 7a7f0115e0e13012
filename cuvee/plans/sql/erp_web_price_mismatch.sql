-- with monthly stages
, priced AS (
    SELECT j.period, j.product_id, j.sku, j.price, w.regular_price,
           CASE WHEN regexp_full_match(trim(w.regular_price), '[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)')
                THEN replace(trim(w.regular_price), ',', '.')::DECIMAL(38, 10)::DOUBLE END AS web_price
    FROM joined j JOIN clean_web w ON w.period = j.period AND w.sku = j.sku
)
SELECT period, product_id, sku, price, regular_price, web_price, web_price - price AS difference
FROM priced WHERE web_price IS NOT NULL AND abs(web_price - price) > 0.005
