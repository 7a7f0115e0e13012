SELECT period, 'drop_complete' AS "check", 'files' AS subject,
       count(DISTINCT kind) FILTER (WHERE kind IN ('erp', 'link', 'web'))::DOUBLE AS observed,
       3.0::DOUBLE AS expected,
       count(DISTINCT kind) FILTER (WHERE kind IN ('erp', 'link', 'web')) = 3 AS passed
FROM export_files GROUP BY period
