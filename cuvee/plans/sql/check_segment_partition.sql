-- with monthly stages
SELECT period, 'partition' AS "check", 'segments' AS subject,
       count(segment)::DOUBLE AS observed, count(*)::DOUBLE AS expected,
       count(segment) = count(*) AS passed
FROM segmented GROUP BY period
