-- with monthly stages
, j AS (SELECT period, count(*) AS n FROM joined GROUP BY period),
w AS (SELECT period, count(*) AS n FROM clean_web GROUP BY period)
SELECT coalesce(j.period, w.period) AS period, 'join_row_count' AS "check", 'joined' AS subject,
       coalesce(j.n, 0)::DOUBLE AS observed, coalesce(w.n, 0)::DOUBLE AS expected,
       coalesce(j.n, 0) = coalesce(w.n, 0) AS passed
FROM j FULL JOIN w ON j.period = w.period
