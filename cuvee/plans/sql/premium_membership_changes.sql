-- with monthly stages
, seg_rows AS (SELECT period, product_id, segment FROM segmented WHERE segment IS NOT NULL),
months AS (SELECT DISTINCT period FROM seg_rows),
comparable AS (
    SELECT period,
           strftime(strptime(period || '-01', '%Y-%m-%d') - INTERVAL 1 MONTH, '%Y-%m') AS previous_period
    FROM months
    WHERE strftime(strptime(period || '-01', '%Y-%m-%d') - INTERVAL 1 MONTH, '%Y-%m')
          IN (SELECT period FROM months)
),
candidates AS (
    SELECT DISTINCT c.period, c.previous_period, r.product_id
    FROM comparable c JOIN seg_rows r ON r.period = c.period OR r.period = c.previous_period
)
SELECT d.period, d.product_id,
       CASE WHEN cur.segment = 'premium' THEN 'entered' ELSE 'left' END AS change,
       prev.segment AS previous_segment, cur.segment AS segment
FROM candidates d
LEFT JOIN seg_rows cur ON cur.period = d.period AND cur.product_id = d.product_id
LEFT JOIN seg_rows prev ON prev.period = d.previous_period AND prev.product_id = d.product_id
WHERE coalesce(cur.segment = 'premium', false) <> coalesce(prev.segment = 'premium', false)
