-- with monthly stages
SELECT period, product_id, sku, nom_produit, price, stock_quantity, stock_status, total_sales FROM joined
