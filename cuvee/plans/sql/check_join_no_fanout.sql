-- with monthly stages
SELECT period, 'no_fanout' AS "check", 'joined.sku' AS subject,
       (count(*) - count(DISTINCT [sku]))::DOUBLE AS observed, 0.0::DOUBLE AS expected,
       count(*) = count(DISTINCT [sku]) AS passed
FROM joined GROUP BY period
