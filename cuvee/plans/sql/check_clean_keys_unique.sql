-- with monthly stages
SELECT period, 'unique' AS "check", 'erp.product_id' AS subject,
       (count(*) - count(DISTINCT coalesce(product_id::VARCHAR, '<null>')))::DOUBLE AS observed,
       0.0::DOUBLE AS expected,
       count(*) = count(DISTINCT coalesce(product_id::VARCHAR, '<null>')) AS passed
FROM clean_erp GROUP BY period
UNION ALL
SELECT period, 'unique', 'link.product_id',
       (count(*) - count(DISTINCT coalesce(product_id::VARCHAR, '<null>')))::DOUBLE, 0.0,
       count(*) = count(DISTINCT coalesce(product_id::VARCHAR, '<null>'))
FROM clean_link GROUP BY period
UNION ALL
SELECT period, 'unique', 'web.sku',
       (count(*) - count(DISTINCT [sku]))::DOUBLE, 0.0,
       count(*) = count(DISTINCT [sku])
FROM clean_web GROUP BY period
