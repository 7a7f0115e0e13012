-- with monthly stages
, rescored AS (
    SELECT r.period, round(r.price, 4) AS rp,
           round(CASE WHEN s.n >= 2 AND s.lo < s.hi THEN (r.price - s.mean_price) / s.sd_price END, 9) AS z
    FROM revenue r JOIN price_stats s ON s.period = r.period
), premium_prices AS (
    SELECT DISTINCT period, round(price, 4) AS rp FROM segmented WHERE segment = 'premium'
), ordinary_prices AS (
    SELECT DISTINCT period, round(price, 4) AS rp FROM segmented WHERE segment = 'ordinary'
), counts AS (
    SELECT r.period,
           count(*) FILTER (WHERE p.rp IS NOT NULL AND r.z <= 2) AS premium_bad,
           count(*) FILTER (WHERE o.rp IS NOT NULL AND r.z > 2) AS ordinary_bad
    FROM rescored r
    LEFT JOIN premium_prices p ON p.period = r.period AND p.rp = r.rp
    LEFT JOIN ordinary_prices o ON o.period = r.period AND o.rp = r.rp
    GROUP BY r.period
)
SELECT period, 'segment_membership' AS "check", 'premium' AS subject, premium_bad::DOUBLE AS observed,
       0.0::DOUBLE AS expected, premium_bad = 0 AS passed FROM counts
UNION ALL
SELECT period, 'segment_membership', 'ordinary', ordinary_bad::DOUBLE, 0.0, ordinary_bad = 0 FROM counts
