-- with monthly stages
SELECT period, rank, product_id, sku, nom_produit, price, total_sales, ca_produit
FROM (
    SELECT *, row_number() OVER (PARTITION BY period ORDER BY ca_produit DESC, product_id)::INTEGER AS rank
    FROM revenue WHERE ca_produit IS NOT NULL
) WHERE rank <= 10
