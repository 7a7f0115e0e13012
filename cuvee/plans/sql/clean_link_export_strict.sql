-- with monthly stages
, both_ids AS (
    SELECT * FROM link_rows WHERE product_id IS NOT NULL AND id_web IS NOT NULL
), ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY period, product_id ORDER BY file_id, src_row) AS rank_product,
           row_number() OVER (PARTITION BY period, id_web ORDER BY product_id, file_id, src_row) AS rank_web
    FROM both_ids
)
SELECT period, product_id, id_web, file_id, src_row FROM ranked
WHERE rank_product = 1 AND rank_web = 1
