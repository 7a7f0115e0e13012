-- with monthly stages
SELECT period,
       count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE product_id IS NULL)::BIGINT AS null_product_id,
       count(*) FILTER (WHERE onsale_web IS NULL)::BIGINT AS null_onsale_web,
       count(*) FILTER (WHERE price IS NULL)::BIGINT AS null_price,
       count(*) FILTER (WHERE isnan(price))::BIGINT AS nan_price,
       count(*) FILTER (WHERE price < 0 AND NOT isnan(price))::BIGINT AS negative_price,
       count(*) FILTER (WHERE price = 0)::BIGINT AS zero_price,
       count(*) FILTER (WHERE stock_quantity IS NULL)::BIGINT AS null_stock_quantity,
       count(*) FILTER (WHERE stock_status IS NULL)::BIGINT AS null_stock_status,
       (count(product_id) - count(DISTINCT product_id))::BIGINT AS duplicate_products
FROM erp_rows GROUP BY period
