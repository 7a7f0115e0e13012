-- with monthly stages
, months AS (SELECT DISTINCT period FROM export_files),
web_once AS (SELECT DISTINCT period, file_id, src_row FROM web_rows),
linked AS (
    SELECT e.period FROM clean_erp e
    WHERE EXISTS (SELECT 1 FROM clean_link l WHERE l.period = e.period AND l.product_id = e.product_id
                  AND l.id_web IS NOT NULL)
)
SELECT m.period,
       (SELECT count(*) FROM erp_rows x WHERE x.period = m.period)::BIGINT AS raw_erp,
       (SELECT count(*) FROM link_rows x WHERE x.period = m.period)::BIGINT AS raw_link,
       (SELECT count(*) FROM web_once x WHERE x.period = m.period)::BIGINT AS raw_web,
       (SELECT count(*) FROM clean_erp x WHERE x.period = m.period)::BIGINT AS clean_erp,
       (SELECT count(*) FROM clean_link x WHERE x.period = m.period)::BIGINT AS clean_link,
       (SELECT count(*) FROM clean_web x WHERE x.period = m.period)::BIGINT AS clean_web,
       (SELECT count(*) FROM linked x WHERE x.period = m.period)::BIGINT AS linked_erp,
       (SELECT count(*) FROM joined x WHERE x.period = m.period)::BIGINT AS joined
FROM months m
