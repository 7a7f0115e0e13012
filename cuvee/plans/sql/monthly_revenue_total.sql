-- with monthly stages
SELECT c.period,
       coalesce(round(sum(r.ca_produit::DECIMAL(38, 2)), 2), 0)::DOUBLE AS chiffre_affaires_total
FROM complete_months c LEFT JOIN revenue r ON r.period = c.period
GROUP BY c.period
