-- with monthly stages
, on_time AS (
    SELECT file_id FROM export_files
    WHERE arrived_at <= strptime(period || '-01', '%Y-%m-%d') + INTERVAL 1 MONTH + INTERVAL 14 DAY + INTERVAL 9 HOUR
),
run_joined AS (
    SELECT e.period, e.product_id, e.price, round(e.price * w.total_sales, 2) AS ca_produit
    FROM (SELECT * FROM erp_rows SEMI JOIN on_time USING (file_id)
          WHERE product_id IS NOT NULL AND onsale_web IS NOT NULL AND price IS NOT NULL
            AND NOT isnan(price) AND stock_quantity IS NOT NULL AND stock_status IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY period, product_id ORDER BY file_id, src_row) = 1) e
    JOIN (SELECT * FROM link_rows SEMI JOIN on_time USING (file_id) WHERE product_id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY period, product_id ORDER BY file_id, src_row) = 1) l
      ON l.period = e.period AND l.product_id = e.product_id
    JOIN (SELECT * FROM web_rows SEMI JOIN on_time USING (file_id)
          WHERE sku IS NOT NULL AND post_type = 'product'
          QUALIFY row_number() OVER (PARTITION BY period, sku ORDER BY file_id, src_row) = 1) w
      ON w.period = l.period AND w.sku = l.id_web
),
run_stats AS (
    SELECT period, avg(price) AS mean, stddev_samp(price) AS sd, min(price) < max(price) AS spread
    FROM run_joined GROUP BY period
),
run_segmented AS (
    SELECT r.period, r.product_id, r.ca_produit,
           CASE WHEN s.spread THEN CASE WHEN round((r.price - s.mean) / s.sd, 9) > 2
                                        THEN 'premium' ELSE 'ordinary' END END AS segment
    FROM run_joined r JOIN run_stats s USING (period)
)
SELECT coalesce(f.period, r.period) AS period, coalesce(f.product_id, r.product_id) AS product_id,
       CASE WHEN r.product_id IS NULL THEN 'added' WHEN f.product_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       r.ca_produit AS run_ca, r.segment AS run_segment, f.ca_produit AS final_ca, f.segment AS final_segment
FROM segmented f FULL JOIN run_segmented r ON r.period = f.period AND r.product_id = f.product_id
WHERE r.product_id IS NULL OR f.product_id IS NULL
   OR r.ca_produit IS DISTINCT FROM f.ca_produit OR r.segment IS DISTINCT FROM f.segment
