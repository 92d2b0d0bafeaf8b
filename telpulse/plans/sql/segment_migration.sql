WITH b AS (
  SELECT ban, snap_dt, CASE WHEN sum(mthly_chrg_amt) < 60 THEN 'low' WHEN sum(mthly_chrg_amt) < 150 THEN 'mid' ELSE 'high' END AS band
  FROM product_instances WHERE upper(trim(stat_cd)) = 'A' GROUP BY 1, 2),
d AS (SELECT snap_dt, lead(snap_dt) OVER (ORDER BY snap_dt) AS nxt FROM (SELECT DISTINCT snap_dt FROM product_instances))
SELECT x.snap_dt, x.band AS band_from, y.band AS band_to, count(*) AS n
FROM b x JOIN d ON d.snap_dt = x.snap_dt JOIN b y ON y.ban = x.ban AND y.snap_dt = d.nxt
GROUP BY 1, 2, 3
