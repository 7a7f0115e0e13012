-- with monthly stages
, figures AS (
    SELECT period, count(*) AS joined_rows,
           coalesce(round(sum(ca_produit::DECIMAL(38, 2)), 2), 0)::DOUBLE AS total_revenue,
           count(*) FILTER (WHERE segment = 'premium') AS premium_count
    FROM segmented GROUP BY period
), wanted AS (
    SELECT period, 'joined_rows' AS subject, web_clean_rows_expected::DOUBLE AS expected FROM expected_figures
    UNION ALL SELECT period, 'total_revenue', ca_total_expected::DOUBLE FROM expected_figures
    UNION ALL SELECT period, 'premium_count', premium_count_expected::DOUBLE FROM expected_figures
), got AS (
    SELECT w.period, w.subject, w.expected,
           coalesce(CASE w.subject WHEN 'joined_rows' THEN f.joined_rows::DOUBLE
                                   WHEN 'total_revenue' THEN f.total_revenue
                                   ELSE f.premium_count::DOUBLE END, 0.0) AS observed
    FROM wanted w LEFT JOIN figures f ON f.period = w.period
    WHERE w.expected IS NOT NULL
)
SELECT period, 'expected' AS "check", subject, observed, expected,
       CASE WHEN subject = 'total_revenue' THEN abs(observed - expected) <= 0.01
            ELSE observed = expected END AS passed
FROM got
