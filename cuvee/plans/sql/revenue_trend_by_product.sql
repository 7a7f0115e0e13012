-- with monthly stages
, cur AS (
    SELECT period, product_id, ca_produit,
           strftime(strptime(period || '-01', '%Y-%m-%d') - INTERVAL 1 MONTH, '%Y-%m') AS previous_period
    FROM revenue
)
SELECT c.period, c.product_id, c.ca_produit, c.previous_period, p.ca_produit AS previous_ca,
       c.ca_produit - p.ca_produit AS delta
FROM cur c LEFT JOIN revenue p ON p.period = c.previous_period AND p.product_id = c.product_id
