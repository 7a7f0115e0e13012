-- with monthly stages
SELECT period, product_id, sku, nom_produit, price, stock_quantity, stock_status
FROM joined WHERE total_sales = 0
