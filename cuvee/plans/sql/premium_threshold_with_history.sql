-- with monthly stages
, months AS (SELECT DISTINCT period FROM segmented),
windowed AS (
    SELECT m.period AS target, s.period AS source_period, s.price
    FROM months m JOIN segmented s
      ON s.period = m.period
      OR s.period = strftime(strptime(m.period || '-01', '%Y-%m-%d') - INTERVAL 1 MONTH, '%Y-%m')
      OR s.period = strftime(strptime(m.period || '-01', '%Y-%m-%d') - INTERVAL 2 MONTH, '%Y-%m')
),
pooled AS (
    SELECT target AS period, count(DISTINCT source_period) AS history_months,
           count(price)::BIGINT AS history_rows, avg(price) AS smoothed_mean,
           stddev_samp(price) AS smoothed_sd
    FROM windowed GROUP BY target
),
smoothed AS (
    SELECT s.period, s.product_id, s.sku, s.nom_produit, s.price, s.z_score, s.segment,
           p.history_months, p.history_rows, p.smoothed_mean, p.smoothed_sd,
           CASE WHEN p.history_rows >= 2 AND p.smoothed_sd > 0
                THEN (s.price - p.smoothed_mean) / p.smoothed_sd END AS smoothed_z
    FROM segmented s LEFT JOIN pooled p ON p.period = s.period
)
SELECT *, CASE WHEN smoothed_z IS NULL THEN NULL
               WHEN round(smoothed_z, 9) > 2 THEN 'premium' ELSE 'ordinary' END AS smoothed_segment
FROM smoothed
