-- with monthly stages
SELECT period, segment, count(*)::BIGINT AS products, avg(price) AS mean_price,
       stddev_samp(price) AS sd_price,
       coalesce(round(sum(ca_produit::DECIMAL(38, 2)), 2), 0)::DOUBLE AS revenue
FROM segmented WHERE segment IS NOT NULL
GROUP BY period, segment
