-- with monthly stages
, web_once AS (
    SELECT DISTINCT period, file_id, src_row, sku, post_type,
        (post_id IS NULL AND post_author IS NULL AND post_date IS NULL AND post_date_gmt IS NULL
         AND post_content IS NULL AND post_title IS NULL AND post_excerpt IS NULL AND post_status IS NULL
         AND comment_status IS NULL AND ping_status IS NULL AND post_password IS NULL AND post_name IS NULL
         AND post_modified IS NULL AND post_modified_gmt IS NULL AND post_parent IS NULL AND guid IS NULL
         AND menu_order IS NULL AND post_type IS NULL AND post_mime_type IS NULL AND comment_count IS NULL
         AND sku IS NULL AND virtual IS NULL AND downloadable IS NULL AND regular_price IS NULL
         AND stock_status IS NULL AND total_sales IS NULL AND average_rating IS NULL
         AND rating_count IS NULL) AS blank
    FROM web_rows
)
SELECT 'erp' AS kind, r.file_id, r.src_row, r.period,
       CASE WHEN r.product_id IS NULL THEN 'missing_key'
            WHEN r.onsale_web IS NULL OR r.price IS NULL OR isnan(r.price) OR r.stock_quantity IS NULL
                 OR r.stock_status IS NULL THEN 'missing_value'
            ELSE 'duplicate' END AS reason
FROM erp_rows r ANTI JOIN clean_erp c ON c.file_id = r.file_id AND c.src_row = r.src_row
UNION ALL
SELECT 'link', r.file_id, r.src_row, r.period,
       CASE WHEN r.product_id IS NULL THEN 'missing_key' ELSE 'duplicate' END
FROM link_rows r ANTI JOIN clean_link c ON c.file_id = r.file_id AND c.src_row = r.src_row
UNION ALL
SELECT 'web', r.file_id, r.src_row, r.period,
       CASE WHEN r.blank THEN 'blank'
            WHEN r.sku IS NULL THEN 'missing_key'
            WHEN r.post_type IS NULL OR r.post_type <> 'product' THEN 'not_product'
            ELSE 'duplicate' END
FROM web_once r ANTI JOIN clean_web c ON c.file_id = r.file_id AND c.src_row = r.src_row
