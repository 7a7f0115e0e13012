-- with monthly stages
, hist AS (
    SELECT product_id, period,
           CAST(substr(period, 1, 4) AS INTEGER) * 12 + CAST(substr(period, 6, 2) AS INTEGER) - 1 AS t,
           total_sales::DOUBLE AS units
    FROM revenue WHERE total_sales IS NOT NULL
), latest AS (
    SELECT max(period) AS until,
           max(CAST(substr(period, 1, 4) AS INTEGER) * 12 + CAST(substr(period, 6, 2) AS INTEGER) - 1) AS until_t
    FROM hist
), fitted AS (
    SELECT product_id, count(*)::BIGINT AS months_observed, max(period) AS last_period,
           avg(units) AS mean_units, regr_slope(units, t) AS trend_per_month,
           regr_intercept(units, t) AS intercept
    FROM hist GROUP BY product_id
)
SELECT f.product_id, f.last_period,
       strftime(strptime(l.until || '-01', '%Y-%m-%d') + INTERVAL 1 MONTH, '%Y-%m') AS forecast_period,
       f.months_observed, f.mean_units, f.trend_per_month,
       greatest(CASE WHEN f.months_observed > 1
                     THEN f.mean_units + f.months_observed / (f.months_observed + 6.0) * (f.intercept + f.trend_per_month * (l.until_t + 1) - f.mean_units)
                     ELSE f.mean_units END, 0.0) AS forecast_units,
       CASE WHEN f.months_observed > 1
            THEN 'damped_trend' ELSE 'mean' END AS method
FROM fitted f, latest l
