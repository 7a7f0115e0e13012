-- with monthly stages
, months AS (SELECT DISTINCT period FROM revenue),
gaps AS (
    SELECT m.period, v.measure, max(abs(v.now - v.past)) AS gap
    FROM months m, LATERAL (
        SELECT 'price' AS measure,
               (SELECT avg((r.price <= x.price)::INT) FROM revenue r WHERE r.period = m.period) AS now,
               (SELECT avg((r.price <= x.price)::INT) FROM revenue r WHERE r.period < m.period) AS past
        FROM (SELECT DISTINCT price FROM revenue) x
        UNION ALL
        SELECT 'units',
               (SELECT avg((r.total_sales <= x.total_sales)::INT) FROM revenue r WHERE r.period = m.period),
               (SELECT avg((r.total_sales <= x.total_sales)::INT) FROM revenue r WHERE r.period < m.period)
        FROM (SELECT DISTINCT total_sales FROM revenue WHERE total_sales IS NOT NULL) x
    ) v GROUP BY ALL
)
SELECT period, (SELECT count(*) FROM revenue r WHERE r.period = m.period) AS month_rows,
       (SELECT count(*) FROM revenue r WHERE r.period < m.period) AS history_rows,
       (SELECT gap FROM gaps g WHERE g.period = m.period AND measure = 'price') AS price_gap,
       (SELECT gap FROM gaps g WHERE g.period = m.period AND measure = 'units') AS units_gap
FROM months m WHERE period > (SELECT min(period) FROM months)
