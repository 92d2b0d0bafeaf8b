WITH counts AS (SELECT snap_dt, count(*) AS n_rows FROM product_instances GROUP BY 1),
recent AS (SELECT * FROM counts ORDER BY snap_dt DESC LIMIT 6)
SELECT snap_dt, n_rows FROM recent
WHERE n_rows >= 0.8 * (SELECT avg(n_rows) FROM recent)
ORDER BY snap_dt DESC LIMIT 1
