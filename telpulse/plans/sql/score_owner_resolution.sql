WITH scored AS (
  SELECT DISTINCT ban FROM propensity_scores WHERE score_dt = (SELECT max(score_dt) FROM propensity_scores)),
core AS (
  SELECT DISTINCT ban FROM product_instances
  WHERE snap_dt = DATE '2024-05-01' AND upper(trim(stat_cd)) = 'A' AND upper(trim(prod_typ_cd)) IN ('HSIA', 'TTV')),
c AS (
  SELECT b.ban, b.cust_id,
         CASE WHEN CAST(b.eff_end_ts AS DATE) = DATE '9999-12-31' AND core.ban IS NOT NULL THEN 1
              WHEN CAST(b.eff_end_ts AS DATE) = DATE '9999-12-31' THEN 2 ELSE 3 END AS priority
  FROM billing_accounts b LEFT JOIN core ON core.ban = b.ban WHERE b.cust_id IS NOT NULL),
best AS (
  SELECT ban, cust_id, priority FROM c
  QUALIFY row_number() OVER (PARTITION BY ban ORDER BY priority, cust_id) = 1)
SELECT s.ban, best.cust_id, CAST(best.priority AS INTEGER) AS priority
FROM scored s LEFT JOIN best ON best.ban = s.ban
