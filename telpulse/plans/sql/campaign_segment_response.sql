WITH arms AS ({{campaign_control_group}}),
snap AS (SELECT snap_dt FROM ({{latest_complete_snapshot}})),
first_touch AS (
  SELECT ban, upper(trim(creative_cd)) AS c FROM campaign_contacts WHERE camp_cd = 'CMP2405'
  QUALIFY row_number() OVER (PARTITION BY ban ORDER BY contact_ts, contact_id, upper(trim(creative_cd))) = 1),
bands AS (
  SELECT p.ban, CASE WHEN sum(p.mthly_chrg_amt) < 60 THEN 'low' WHEN sum(p.mthly_chrg_amt) < 150 THEN 'mid'
                     ELSE 'high' END AS band
  FROM product_instances p JOIN snap s ON p.snap_dt = s.snap_dt WHERE upper(trim(p.stat_cd)) = 'A' GROUP BY p.ban),
r AS (
  SELECT CASE WHEN a.arm = 'treatment' THEN f.c ELSE 'NONE' END AS creative, a.arm,
         coalesce(b.band, 'inactive') AS segment
  FROM arms a LEFT JOIN first_touch f ON f.ban = a.ban LEFT JOIN bands b ON b.ban = a.ban),
per AS (SELECT creative, arm, segment, count(*) AS customers FROM r GROUP BY 1, 2, 3)
SELECT creative, arm, segment, customers, customers / sum(customers) OVER (PARTITION BY creative, arm) AS share FROM per
