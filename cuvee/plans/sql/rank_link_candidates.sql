-- with monthly stages
, pairs AS (
    SELECT DISTINCT period, id_web, product_id FROM link_rows
    WHERE product_id IS NOT NULL AND id_web IS NOT NULL
)
SELECT period, id_web, product_id,
       row_number() OVER (PARTITION BY period, id_web ORDER BY product_id)::INTEGER AS candidate_rank,
       count(*) OVER (PARTITION BY period, id_web)::BIGINT AS candidates
FROM pairs
