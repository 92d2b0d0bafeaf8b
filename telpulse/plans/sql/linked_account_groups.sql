WITH RECURSIVE k AS (
  SELECT DISTINCT ban, 'c' || cust_id AS key FROM billing_accounts WHERE ban IS NOT NULL AND cust_id IS NOT NULL
  UNION SELECT DISTINCT ban, 's' || imsi_num FROM sim_records WHERE rec_knd_cd = 'HOLDER' AND ban IS NOT NULL AND imsi_num IS NOT NULL),
a AS (SELECT ban FROM billing_accounts WHERE ban IS NOT NULL UNION SELECT ban FROM sim_records WHERE rec_knd_cd = 'HOLDER' AND ban IS NOT NULL),
e AS (SELECT DISTINCT x.ban AS a, y.ban AS b FROM k x JOIN k y ON x.key = y.key AND x.ban <> y.ban),
r AS (SELECT ban, ban AS other FROM a UNION SELECT r.ban, e.b FROM r JOIN e ON e.a = r.other),
g AS (SELECT ban, min(other) AS group_id FROM r GROUP BY 1)
SELECT ban, group_id, count(*) OVER (PARTITION BY group_id) AS n_accounts FROM g
