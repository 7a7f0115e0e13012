-- with monthly stages
SELECT c.period,
       count(s.product_id)::BIGINT AS joined_rows,
       coalesce(round(sum(s.ca_produit::DECIMAL(38, 2)), 2), 0)::DOUBLE AS total_revenue,
       count(*) FILTER (WHERE s.segment = 'premium')::BIGINT AS premium_count,
       count(*) FILTER (WHERE s.segment = 'ordinary')::BIGINT AS ordinary_count,
       CASE WHEN count(s.price) >= 2 AND min(s.price) < max(s.price) THEN avg(s.price) END AS mean_price,
       CASE WHEN count(s.price) >= 2 AND min(s.price) < max(s.price) THEN stddev_samp(s.price) END AS sd_price
FROM complete_months c LEFT JOIN segmented s ON s.period = c.period
GROUP BY c.period
