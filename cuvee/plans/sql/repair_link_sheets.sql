-- with monthly stages
, unlinked AS (
    SELECT e.period, e.product_id, e.price,
           (SELECT max(k.period) FROM clean_link k
            WHERE k.product_id = e.product_id AND k.id_web IS NOT NULL AND k.period < e.period) AS link_period
    FROM clean_erp e
    WHERE NOT EXISTS (SELECT 1 FROM clean_link l
                      WHERE l.period = e.period AND l.product_id = e.product_id AND l.id_web IS NOT NULL)
)
SELECT u.period, u.product_id, w.sku, u.link_period, w.post_title AS nom_produit, u.price, w.total_sales,
       round(u.price * w.total_sales, 2) AS ca_produit
FROM unlinked u
JOIN clean_link k ON k.product_id = u.product_id AND k.period = u.link_period
JOIN clean_web w ON w.period = u.period AND w.sku = k.id_web
WHERE NOT EXISTS (SELECT 1 FROM joined j WHERE j.period = u.period AND j.sku = w.sku)
QUALIFY row_number() OVER (PARTITION BY u.period, w.sku ORDER BY u.product_id) = 1
