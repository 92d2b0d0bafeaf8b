WITH events AS (
  SELECT ban, date_trunc('week', deact_dt)::DATE AS ref_dt, min(deact_dt) AS label_dt FROM deactivations
  WHERE vol = 1 AND ban IS NOT NULL AND deact_dt BETWEEN DATE '2024-01-01' AND DATE '2024-05-31' GROUP BY 1, 2),
seen AS (
  SELECT DISTINCT ban, date_trunc('week', snap_dt)::DATE AS ref_dt FROM product_instances
  WHERE upper(trim(stat_cd)) = 'A' AND ban IS NOT NULL AND snap_dt BETWEEN DATE '2024-01-01' AND DATE '2024-05-31')
SELECT ban, ref_dt, 1 AS label, label_dt FROM events
UNION ALL
SELECT ban, ref_dt, 0, NULL FROM seen ANTI JOIN events USING (ban, ref_dt)
