-- with monthly stages
, series AS (
    SELECT product_id, period,
           CAST(substr(period, 1, 4) AS INTEGER) * 12 + CAST(substr(period, 6, 2) AS INTEGER) - 1 AS t,
           total_sales::DOUBLE AS u
    FROM revenue WHERE total_sales IS NOT NULL
), fits AS (
    SELECT cur.product_id, cur.period, cur.t, cur.u, count(*) AS n, avg(h.u) AS mean_u,
           regr_slope(h.u, h.t) AS slope, regr_intercept(h.u, h.t) AS intercept
    FROM series cur JOIN series h ON h.product_id = cur.product_id AND h.period < cur.period
    GROUP BY cur.product_id, cur.period, cur.t, cur.u
), backtested AS (
    SELECT f.period, f.u,
           greatest(CASE WHEN f.n > 1
                         THEN f.mean_u + f.n / (f.n + 6.0) * (f.intercept + f.slope * f.t - f.mean_u)
                         ELSE f.mean_u END, 0.0) AS forecast
    FROM fits f
)
SELECT period, count(*)::BIGINT AS products, avg(abs(forecast - u)) AS mae, avg(forecast - u) AS bias,
       avg(abs(u)) AS mean_units
FROM backtested GROUP BY period
