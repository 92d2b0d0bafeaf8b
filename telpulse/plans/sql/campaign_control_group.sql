WITH eligible AS (
  SELECT DISTINCT ban FROM product_instances
  WHERE upper(trim(stat_cd)) = 'A' AND snap_dt = DATE '2024-05-01'),
treated AS (SELECT DISTINCT ban FROM campaign_contacts WHERE camp_cd = 'CMP2405')
SELECT e.ban, CASE WHEN t.ban IS NOT NULL THEN 'treatment' ELSE 'control' END AS arm
FROM eligible e LEFT JOIN treated t ON e.ban = t.ban
