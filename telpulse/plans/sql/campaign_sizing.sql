WITH cur AS (
  SELECT DISTINCT ban, upper(trim(acct_typ_cd)) AS t FROM billing_accounts
  WHERE CAST(eff_end_ts AS DATE) = DATE '9999-12-31'),
s1 AS (SELECT DISTINCT ban FROM cur),
s2 AS (SELECT DISTINCT ban FROM cur WHERE t = 'RES'),
act AS (SELECT DISTINCT ban FROM product_instances WHERE snap_dt = DATE '2024-05-01' AND upper(trim(stat_cd)) = 'A'),
s3 AS (SELECT ban FROM s2 WHERE ban IN (SELECT ban FROM act)),
ex AS (
  SELECT ban FROM call_sessions
  WHERE part_dt BETWEEN DATE '2024-04-01' AND DATE '2024-04-30'
    AND (lower(trim(call_rsn_txt)) LIKE '%cancel%' OR lower(trim(call_rsn_txt)) LIKE '%move%')),
s4 AS (SELECT ban FROM s3 WHERE NOT EXISTS (SELECT 1 FROM ex WHERE ex.ban = s3.ban)),
c AS (
  SELECT 1 AS step, 'current_accounts' AS step_name, count(*) AS n FROM s1
  UNION ALL SELECT 2, 'account_type', count(*) FROM s2
  UNION ALL SELECT 3, 'active', count(*) FROM s3
  UNION ALL SELECT 4, 'no_cancel_call', count(*) FROM s4)
SELECT step, step_name, n AS n_accounts, n / (SELECT n FROM c WHERE step = 1) AS share FROM c
