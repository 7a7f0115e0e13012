-- with monthly stages
, hist AS (
    SELECT product_id, period, id_web,
           lag(period) OVER (PARTITION BY product_id ORDER BY period) AS previous_period,
           lag(id_web) OVER (PARTITION BY product_id ORDER BY period) AS previous_id_web
    FROM clean_link
)
SELECT product_id, period, previous_period, previous_id_web, id_web
FROM hist WHERE previous_period IS NOT NULL AND id_web IS DISTINCT FROM previous_id_web
