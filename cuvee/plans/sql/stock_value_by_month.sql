-- with monthly stages
SELECT period, stock_status, count(*)::BIGINT AS products, sum(stock_quantity)::BIGINT AS bottles,
       round(sum((price * stock_quantity)::DECIMAL(38, 6)), 2)::DOUBLE AS stock_value
FROM clean_erp GROUP BY period, stock_status
