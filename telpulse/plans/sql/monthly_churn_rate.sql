WITH months AS (SELECT DISTINCT snap_dt FROM product_instances),
base AS (SELECT DISTINCT snap_dt, ban FROM product_instances WHERE upper(trim(stat_cd)) = 'A'),
dz AS (SELECT DISTINCT * FROM deactivations WHERE deact_dt IS NOT NULL),
per AS (
  SELECT b.snap_dt, count(*) AS base,
    count(*) FILTER (WHERE EXISTS (SELECT 1 FROM dz WHERE dz.ban = b.ban AND dz.vol = 1 AND date_trunc('month', dz.deact_dt) = b.snap_dt)) AS vol_churn,
    count(*) FILTER (WHERE EXISTS (SELECT 1 FROM dz WHERE dz.ban = b.ban AND dz.invol = 1 AND date_trunc('month', dz.deact_dt) = b.snap_dt)) AS invol_churn
  FROM base b GROUP BY 1)
SELECT m.snap_dt, coalesce(base, 0) AS base, coalesce(vol_churn, 0) AS vol_churn, coalesce(invol_churn, 0) AS invol_churn,
  vol_churn / nullif(base, 0) AS vol_rate, invol_churn / nullif(base, 0) AS invol_rate
FROM months m LEFT JOIN per p ON p.snap_dt = m.snap_dt
