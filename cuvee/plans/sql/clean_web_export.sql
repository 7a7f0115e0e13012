-- with monthly stages
SELECT period, sku, file_id, src_row, post_id, post_author, post_date, post_date_gmt, post_content,
       post_title, post_excerpt, post_status, comment_status, ping_status, post_password, post_name,
       post_modified, post_modified_gmt, post_parent, guid, menu_order, post_type, post_mime_type,
       comment_count, virtual, downloadable, regular_price, stock_status, total_sales,
       average_rating, rating_count
FROM clean_web
