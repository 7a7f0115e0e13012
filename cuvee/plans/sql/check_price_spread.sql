-- with monthly stages
SELECT c.period, 'spread' AS "check", 'price' AS subject, stddev_samp(r.price) AS observed,
       NULL::DOUBLE AS expected,
       coalesce(count(r.price) >= 2 AND min(r.price) < max(r.price), false) AS passed
FROM complete_months c LEFT JOIN revenue r ON r.period = c.period
GROUP BY c.period
