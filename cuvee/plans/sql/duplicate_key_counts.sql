-- with monthly stages
, web_once AS (SELECT DISTINCT period, file_id, src_row, sku FROM web_rows)
SELECT period, 'erp' AS kind, 'product_id' AS key_column, count(*)::BIGINT AS rows,
       count(DISTINCT [product_id])::BIGINT AS distinct_keys,
       (count(*) - count(DISTINCT [product_id]))::BIGINT AS surplus
FROM erp_rows GROUP BY period
UNION ALL
SELECT period, 'link', 'product_id', count(*), count(DISTINCT [product_id]), count(*) - count(DISTINCT [product_id])
FROM link_rows GROUP BY period
UNION ALL
SELECT period, 'link', 'id_web', count(*), count(DISTINCT [id_web]), count(*) - count(DISTINCT [id_web])
FROM link_rows GROUP BY period
UNION ALL
SELECT period, 'web', 'sku', count(*), count(DISTINCT [sku]), count(*) - count(DISTINCT [sku])
FROM web_once GROUP BY period
