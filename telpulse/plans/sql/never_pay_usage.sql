WITH c AS ({{payment_cohort}}),
a AS (SELECT ban, never_paid, min(activation_dt) AS since FROM c GROUP BY 1, 2),
m AS (SELECT unnest([DATE '2024-04-01', DATE '2024-05-01', DATE '2024-06-01']) AS month),
act AS (
  SELECT DISTINCT ban, CAST(start_ts AS DATE) AS day, CAST(date_trunc('month', start_ts) AS DATE) AS month,
    coalesce(login_cnt, 0) > 0 AS login, coalesce(arm_cnt, 0) > 0 AS arm
  FROM security_records WHERE rec_knd_cd = 'ACTIVITY'),
h AS (
  SELECT a.never_paid, m.month,
    coalesce(100.0 * (SELECT count(DISTINCT day) FROM act WHERE act.ban = a.ban AND act.month = m.month AND login)
      / nullif((SELECT count(DISTINCT day) FROM act WHERE act.month = m.month AND login), 0), 0) AS l,
    coalesce(100.0 * (SELECT count(DISTINCT day) FROM act WHERE act.ban = a.ban AND act.month = m.month AND arm)
      / nullif((SELECT count(DISTINCT day) FROM act WHERE act.month = m.month AND arm), 0), 0) AS r
  FROM a JOIN m ON a.since < m.month)
SELECT never_paid, month, count(*) AS accounts, count(*) FILTER (l > 0) AS users, avg(l) AS login_consistency, avg(r) AS arming_consistency
FROM h GROUP BY 1, 2
