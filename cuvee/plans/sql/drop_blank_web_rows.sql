SELECT DISTINCT file_id, src_row FROM web_export
WHERE NOT (post_id IS NULL AND post_author IS NULL AND post_date IS NULL AND post_date_gmt IS NULL
    AND post_content IS NULL AND post_title IS NULL AND post_excerpt IS NULL AND post_status IS NULL
    AND comment_status IS NULL AND ping_status IS NULL AND post_password IS NULL AND post_name IS NULL
    AND post_modified IS NULL AND post_modified_gmt IS NULL AND post_parent IS NULL AND guid IS NULL
    AND menu_order IS NULL AND post_type IS NULL AND post_mime_type IS NULL AND comment_count IS NULL
    AND sku IS NULL AND virtual IS NULL AND downloadable IS NULL AND regular_price IS NULL
    AND stock_status IS NULL AND total_sales IS NULL AND average_rating IS NULL AND rating_count IS NULL)
