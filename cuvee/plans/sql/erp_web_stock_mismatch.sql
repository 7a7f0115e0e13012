-- with monthly stages
SELECT j.period, j.product_id, j.sku, j.stock_quantity, j.stock_status AS erp_stock_status,
       w.stock_status AS web_stock_status
FROM joined j JOIN clean_web w ON w.period = j.period AND w.sku = j.sku
WHERE j.stock_status IS DISTINCT FROM w.stock_status
