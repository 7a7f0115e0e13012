-- with monthly stages
, both_ids AS (SELECT * FROM link_rows WHERE product_id IS NOT NULL AND id_web IS NOT NULL),
strict_link AS (
    SELECT * FROM both_ids
    QUALIFY row_number() OVER (PARTITION BY period, product_id ORDER BY file_id, src_row) = 1
        AND row_number() OVER (PARTITION BY period, id_web ORDER BY product_id, file_id, src_row) = 1
),
strict_joined AS (
    SELECT e.period, e.product_id, e.price, round(e.price * w.total_sales, 2) AS ca_produit
    FROM clean_erp e JOIN strict_link l ON l.period = e.period AND l.product_id = e.product_id
    JOIN clean_web w ON w.period = l.period AND w.sku = l.id_web
),
strict_segmented AS (
    SELECT j.period, j.product_id, j.ca_produit,
           CASE WHEN s.lo < s.hi THEN CASE WHEN round((j.price - s.mean) / s.sd, 9) > 2
                                           THEN 'premium' ELSE 'ordinary' END END AS segment
    FROM strict_joined j
    JOIN (SELECT period, avg(price) AS mean, stddev_samp(price) AS sd, min(price) AS lo, max(price) AS hi
          FROM strict_joined GROUP BY period) s USING (period)
)
SELECT coalesce(c.period, s.period) AS period, coalesce(c.product_id, s.product_id) AS product_id,
       CASE WHEN s.product_id IS NULL THEN 'lost' WHEN c.product_id IS NULL THEN 'gained' ELSE 'changed' END AS change,
       c.ca_produit AS current_ca, c.segment AS current_segment, s.ca_produit AS strict_ca, s.segment AS strict_segment
FROM segmented c FULL JOIN strict_segmented s ON s.period = c.period AND s.product_id = c.product_id
WHERE s.product_id IS NULL OR c.product_id IS NULL
   OR c.ca_produit IS DISTINCT FROM s.ca_produit OR c.segment IS DISTINCT FROM s.segment
