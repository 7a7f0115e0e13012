-- with monthly stages
SELECT e.period, e.product_id, l.id_web, e.price,
       CASE WHEN l.product_id IS NULL THEN 'no_link_row'
            WHEN l.id_web IS NULL THEN 'null_id_web'
            ELSE 'sku_not_on_web' END AS reason
FROM clean_erp e
LEFT JOIN clean_link l ON l.period = e.period AND l.product_id = e.product_id
WHERE e.onsale_web = 1
  AND NOT EXISTS (SELECT 1 FROM joined j WHERE j.period = e.period AND j.product_id = e.product_id)
