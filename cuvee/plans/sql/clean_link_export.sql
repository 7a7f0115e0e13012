-- with monthly stages
SELECT period, product_id, id_web, file_id, src_row FROM clean_link
