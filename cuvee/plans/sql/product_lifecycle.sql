-- with monthly stages
SELECT product_id, min(period) AS first_period, max(period) AS last_period,
       count(DISTINCT period)::BIGINT AS months_present,
       coalesce(sum(total_sales), 0)::BIGINT AS total_units,
       coalesce(round(sum(ca_produit::DECIMAL(38, 2)), 2), 0)::DOUBLE AS total_revenue
FROM revenue GROUP BY product_id
