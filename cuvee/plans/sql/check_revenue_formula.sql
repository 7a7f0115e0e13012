-- with monthly stages
SELECT period, 'formula' AS "check", 'ca_produit' AS subject,
       count(*) FILTER (WHERE abs(ca_produit - price * total_sales) > 0.01)::DOUBLE AS observed,
       0.0::DOUBLE AS expected,
       count(*) FILTER (WHERE abs(ca_produit - price * total_sales) > 0.01) = 0 AS passed
FROM revenue GROUP BY period
