WITH eligible AS (
  SELECT DISTINCT ban FROM product_instances
  WHERE upper(trim(stat_cd)) = 'A' AND snap_dt = DATE '2024-05-01'),
treated AS (SELECT DISTINCT ban FROM campaign_contacts WHERE camp_cd = 'CMP2405'),
arms AS (
  SELECT e.ban, CASE WHEN t.ban IS NOT NULL THEN 'treatment' ELSE 'control' END AS arm
  FROM eligible e LEFT JOIN treated t ON e.ban = t.ban),
a AS (SELECT DISTINCT * FROM campaign_contacts WHERE channel_cd = 'AGENT'),
per AS (
  SELECT ban, count(*) AS attempts,
         bool_or(upper(trim(disposition)) IN ('ACCEPTED', 'DECLINED') OR coalesce(converted, 0) = 1) AS reached
  FROM a GROUP BY 1)
SELECT p.ban, p.attempts, coalesce(arms.arm, 'test') AS assignment
FROM per p LEFT JOIN arms ON arms.ban = p.ban
WHERE p.attempts >= 5 AND NOT coalesce(p.reached, false)
