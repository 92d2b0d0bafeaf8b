SELECT DISTINCT ban, snap_dt AS ref_dt, 0 AS label, CAST(NULL AS DATE) AS label_dt FROM product_instances
WHERE upper(trim(stat_cd)) = 'A' AND ban IS NOT NULL AND snap_dt = DATE '2024-05-01'
