-- with monthly stages
, hist AS (
    SELECT product_id, period, price,
           lag(period) OVER (PARTITION BY product_id ORDER BY period) AS previous_period,
           lag(price) OVER (PARTITION BY product_id ORDER BY period) AS previous_price
    FROM clean_erp
)
SELECT product_id, period, previous_period, previous_price, price,
       CASE WHEN previous_price <> 0 THEN (price - previous_price) / previous_price * 100 END AS change_pct
FROM hist WHERE previous_period IS NOT NULL AND price <> previous_price
