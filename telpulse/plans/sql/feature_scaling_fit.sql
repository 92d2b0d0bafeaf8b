WITH b AS ({{billing_stats_features}}),
c AS ({{call_lookback_features}}),
f AS (
  SELECT b.ban, b.ref_dt, b.bill_mean, b.bill_std, c.talk_mean, c.n_sessions::DOUBLE AS n_sessions
  FROM b JOIN c ON c.ban = b.ban AND c.ref_dt = b.ref_dt),
fit AS (SELECT * FROM f WHERE ref_dt < DATE '2024-01-01'),
med AS (
  SELECT median(bill_mean) AS m1, median(bill_std) AS m2, median(talk_mean) AS m3, median(n_sessions) AS m4 FROM fit),
imp AS (
  SELECT coalesce(bill_mean, m1) AS x1, coalesce(bill_std, m2) AS x2, coalesce(talk_mean, m3) AS x3, coalesce(n_sessions, m4) AS x4
  FROM fit, med),
mom AS (
  SELECT avg(x1) a1, stddev_pop(x1) s1, avg(x2) a2, stddev_pop(x2) s2, avg(x3) a3, stddev_pop(x3) s3, avg(x4) a4, stddev_pop(x4) s4
  FROM imp)
SELECT f.ban, f.ref_dt,
  CASE WHEN s1 > 0 THEN (coalesce(bill_mean, m1) - a1) / s1 ELSE 0.0 END AS bill_mean,
  CASE WHEN s2 > 0 THEN (coalesce(bill_std, m2) - a2) / s2 ELSE 0.0 END AS bill_std,
  CASE WHEN s3 > 0 THEN (coalesce(talk_mean, m3) - a3) / s3 ELSE 0.0 END AS talk_mean,
  CASE WHEN s4 > 0 THEN (coalesce(n_sessions, m4) - a4) / s4 ELSE 0.0 END AS n_sessions
FROM f, med, mom WHERE f.ref_dt = DATE '2024-05-01'
