-- with monthly stages
SELECT period, product_id, sku, nom_produit, price, total_sales, ca_produit, z_score, segment
FROM segmented
