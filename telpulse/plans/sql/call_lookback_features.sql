WITH spine AS (SELECT DISTINCT ban, snap_dt AS ref_dt FROM product_instances WHERE upper(trim(stat_cd)) = 'A'),
c AS (
  SELECT DISTINCT * FROM call_sessions WHERE ban IS NOT NULL),
c2 AS (
  SELECT ban, part_dt, sess_id, emp_id_cnt, escaln_cnt,
    TRY_CAST(trim(list_filter(durtn_kv, lambda x: x.key = 'talk_sec')[1].value) AS DOUBLE) AS talk,
    TRY_CAST(trim(list_filter(durtn_kv, lambda x: x.key = 'hold_sec')[1].value) AS DOUBLE) AS hold
  FROM c),
a AS (
  SELECT s.ban, s.ref_dt, count(DISTINCT sess_id) AS n, avg(talk) AS tm, stddev_samp(talk) AS ts, sum(talk) AS tsum,
         max(talk) AS tmax, avg(hold) AS hm, sum(hold) AS hsum, max(emp_id_cnt) AS am, sum(escaln_cnt) AS esc
  FROM spine s JOIN c2 ON c2.ban = s.ban AND c2.part_dt >= s.ref_dt - INTERVAL 180 DAY AND c2.part_dt < s.ref_dt
  GROUP BY 1, 2)
SELECT s.ban, s.ref_dt, coalesce(a.n, 0) AS n_sessions, a.tm AS talk_mean, a.ts AS talk_std,
  CASE WHEN a.ban IS NULL THEN 0.0 ELSE a.tsum END AS talk_sum, a.tmax AS talk_max, a.hm AS hold_mean,
  CASE WHEN a.ban IS NULL THEN 0.0 ELSE a.hsum END AS hold_sum, CAST(a.am AS INTEGER) AS agents_max,
  CAST(CASE WHEN a.ban IS NULL THEN 0 ELSE a.esc END AS BIGINT) AS escalations
FROM spine s LEFT JOIN a ON a.ban = s.ban AND a.ref_dt = s.ref_dt
