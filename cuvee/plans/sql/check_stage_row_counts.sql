-- with monthly stages
, stages AS (
    SELECT period, 'clean_erp' AS subject FROM clean_erp
    UNION ALL SELECT period, 'clean_link' FROM clean_link
    UNION ALL SELECT period, 'clean_web' FROM clean_web
    UNION ALL SELECT period, 'joined' FROM joined
    UNION ALL SELECT period, 'premium' FROM segmented WHERE segment = 'premium'
    UNION ALL SELECT period, 'ordinary' FROM segmented WHERE segment = 'ordinary'
), names AS (
    SELECT * FROM (VALUES ('clean_erp'), ('clean_link'), ('clean_web'), ('joined'), ('premium'), ('ordinary')) t(subject)
), counts AS (
    SELECT c.period, n.subject,
           (SELECT count(*) FROM stages s WHERE s.period = c.period AND s.subject = n.subject) AS rows
    FROM complete_months c CROSS JOIN names n
)
SELECT period, 'row_count' AS "check", subject, rows::DOUBLE AS observed, NULL::DOUBLE AS expected,
       rows >= 1 AS passed
FROM counts
