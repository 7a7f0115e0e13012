-- with monthly stages
SELECT period, 'non_negative' AS "check", 'ca_produit' AS subject,
       count(*) FILTER (WHERE ca_produit < 0)::DOUBLE AS observed, 0.0::DOUBLE AS expected,
       count(*) FILTER (WHERE ca_produit < 0) = 0 AS passed
FROM revenue GROUP BY period
