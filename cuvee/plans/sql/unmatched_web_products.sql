-- with monthly stages
SELECT w.period, w.sku, w.post_title AS nom_produit, w.total_sales,
       CASE WHEN EXISTS (SELECT 1 FROM clean_link l WHERE l.period = w.period AND l.id_web = w.sku)
            THEN 'no_erp' ELSE 'no_link' END AS reason
FROM clean_web w
WHERE NOT EXISTS (SELECT 1 FROM joined j WHERE j.period = w.period AND j.sku = w.sku)
