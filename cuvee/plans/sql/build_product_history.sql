-- with monthly stages
, months AS (
    SELECT *, strftime(strptime(period || '-01', '%Y-%m-%d') - INTERVAL 1 MONTH, '%Y-%m') AS previous FROM joined
),
marked AS (
    SELECT m.*, CASE WHEN p.product_id IS NULL THEN 1 ELSE 0 END AS starts
    FROM months m LEFT JOIN joined p
      ON p.period = m.previous AND p.product_id = m.product_id AND p.sku = m.sku AND p.price = m.price
     AND p.nom_produit IS NOT DISTINCT FROM m.nom_produit
),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY product_id ORDER BY period) AS version FROM marked)
SELECT product_id, version::INTEGER AS version, min(period) AS valid_from, max(period) AS valid_to,
       any_value(sku) AS sku, any_value(nom_produit) AS nom_produit, any_value(price) AS price,
       max(period) = (SELECT max(period) FROM joined) AS is_current
FROM numbered GROUP BY product_id, version
