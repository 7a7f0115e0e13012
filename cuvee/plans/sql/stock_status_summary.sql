-- with monthly stages
SELECT j.period, j.stock_status, count(*)::BIGINT AS products,
       coalesce(sum(j.total_sales), 0)::BIGINT AS units,
       coalesce(round(sum(r.ca_produit::DECIMAL(38, 2)), 2), 0)::DOUBLE AS revenue
FROM joined j JOIN revenue r ON r.period = j.period AND r.product_id = j.product_id
GROUP BY j.period, j.stock_status
