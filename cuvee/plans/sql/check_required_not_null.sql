-- with monthly stages
, missing AS (
    SELECT period, 'erp.product_id' AS subject, count(*) FILTER (WHERE product_id IS NULL) AS n FROM clean_erp GROUP BY period
    UNION ALL SELECT period, 'erp.onsale_web', count(*) FILTER (WHERE onsale_web IS NULL) FROM clean_erp GROUP BY period
    UNION ALL SELECT period, 'erp.price', count(*) FILTER (WHERE price IS NULL OR isnan(price)) FROM clean_erp GROUP BY period
    UNION ALL SELECT period, 'erp.stock_quantity', count(*) FILTER (WHERE stock_quantity IS NULL) FROM clean_erp GROUP BY period
    UNION ALL SELECT period, 'erp.stock_status', count(*) FILTER (WHERE stock_status IS NULL) FROM clean_erp GROUP BY period
    UNION ALL SELECT period, 'link.product_id', count(*) FILTER (WHERE product_id IS NULL) FROM clean_link GROUP BY period
    UNION ALL SELECT period, 'web.sku', count(*) FILTER (WHERE sku IS NULL) FROM clean_web GROUP BY period
    UNION ALL SELECT period, 'web.total_sales', count(*) FILTER (WHERE total_sales IS NULL) FROM clean_web GROUP BY period
    UNION ALL SELECT period, 'joined.product_id', count(*) FILTER (WHERE product_id IS NULL) FROM joined GROUP BY period
    UNION ALL SELECT period, 'joined.sku', count(*) FILTER (WHERE sku IS NULL) FROM joined GROUP BY period
    UNION ALL SELECT period, 'joined.price', count(*) FILTER (WHERE price IS NULL OR isnan(price)) FROM joined GROUP BY period
    UNION ALL SELECT period, 'joined.total_sales', count(*) FILTER (WHERE total_sales IS NULL) FROM joined GROUP BY period
)
SELECT period, 'not_null' AS "check", subject, n::DOUBLE AS observed, 0.0::DOUBLE AS expected, n = 0 AS passed
FROM missing
