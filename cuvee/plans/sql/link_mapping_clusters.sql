WITH RECURSIVE
link_rows AS (
    SELECT DISTINCT f.period, l.file_id, l.src_row, l.product_id, l.id_web
    FROM link_export l JOIN export_files f ON l.file_id = f.file_id
),
clean_link AS (
    SELECT * FROM link_rows
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY period, product_id ORDER BY file_id, src_row) = 1
),
edges AS (SELECT DISTINCT product_id, id_web FROM clean_link WHERE id_web IS NOT NULL),
linked AS (
    SELECT DISTINCT a.product_id AS src, b.product_id AS dst
    FROM edges a JOIN edges b ON a.id_web = b.id_web
),
reach(src, dst) AS (
    SELECT src, dst FROM linked
    UNION
    SELECT r.src, l.dst FROM reach r JOIN linked l ON l.src = r.dst
),
clusters AS (SELECT src AS product_id, min(dst) AS cluster_id FROM reach GROUP BY src),
sizes AS (SELECT cluster_id, count(*) AS cluster_products FROM clusters GROUP BY cluster_id),
web_ids AS (
    SELECT c.cluster_id, count(DISTINCT e.id_web) AS cluster_web_ids
    FROM clusters c JOIN edges e ON e.product_id = c.product_id GROUP BY c.cluster_id
)
SELECT c.product_id, c.cluster_id, s.cluster_products::BIGINT AS cluster_products,
       w.cluster_web_ids::BIGINT AS cluster_web_ids
FROM clusters c JOIN sizes s ON s.cluster_id = c.cluster_id JOIN web_ids w ON w.cluster_id = c.cluster_id
