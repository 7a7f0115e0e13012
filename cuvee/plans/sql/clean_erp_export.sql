-- with monthly stages
SELECT period, product_id, onsale_web, price, stock_quantity, stock_status, file_id, src_row
FROM clean_erp
