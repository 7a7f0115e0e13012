-- with monthly stages
, sold AS (SELECT period, product_id, price, total_sales AS units FROM revenue WHERE total_sales IS NOT NULL),
months AS (
    SELECT m.period, p.period AS previous
    FROM (SELECT DISTINCT period FROM sold) m JOIN (SELECT DISTINCT period FROM sold) p
      ON p.period = strftime(strptime(m.period || '-01', '%Y-%m-%d') - INTERVAL 1 MONTH, '%Y-%m')
),
products AS (
    SELECT m.period, s.product_id FROM months m JOIN sold s ON s.period IN (m.period, m.previous)
    GROUP BY ALL
),
pairs AS (
    SELECT x.period, n.price AS p1, n.units AS u1, o.price AS p0, o.units AS u0
    FROM products x JOIN months m USING (period)
    LEFT JOIN sold n ON n.period = m.period AND n.product_id = x.product_id
    LEFT JOIN sold o ON o.period = m.previous AND o.product_id = x.product_id
)
SELECT period,
       round(sum(coalesce(p1 * u1, 0) - coalesce(p0 * u0, 0)), 2) AS revenue_change,
       round(coalesce(sum((p1 - p0) * u0), 0), 2) AS price_effect,
       round(coalesce(sum(p1 * (u1 - u0)), 0), 2) AS volume_effect,
       round(coalesce(sum(p1 * u1) FILTER (WHERE u0 IS NULL), 0), 2) AS new_products,
       round(coalesce(sum(-p0 * u0) FILTER (WHERE u1 IS NULL), 0), 2) AS lost_products
FROM pairs GROUP BY period
