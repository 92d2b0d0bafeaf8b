WITH eligible AS (
  SELECT DISTINCT ban FROM product_instances
  WHERE upper(trim(stat_cd)) = 'A' AND snap_dt = DATE '2024-05-01'),
treated AS (SELECT DISTINCT ban FROM campaign_contacts WHERE camp_cd = 'CMP2405'),
arms AS (
  SELECT e.ban, CASE WHEN t.ban IS NOT NULL THEN 'treatment' ELSE 'control' END AS arm
  FROM eligible e LEFT JOIN treated t ON e.ban = t.ban),
dates AS (SELECT * FROM (VALUES (DATE '2024-05-01'), (DATE '2024-06-01')) v(snap_dt)),
act AS (SELECT DISTINCT ban, snap_dt FROM product_instances WHERE upper(trim(stat_cd)) = 'A')
SELECT a.arm, dt.snap_dt, count(*) AS n_cohort, count(act.ban) AS n_active,
       count(act.ban) / count(*) AS retention
FROM arms a CROSS JOIN dates dt
LEFT JOIN act ON act.ban = a.ban AND act.snap_dt = dt.snap_dt
GROUP BY 1, 2
