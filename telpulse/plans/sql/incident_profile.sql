WITH i AS (
  SELECT DISTINCT ON (rec_id) rec_id, ban, CAST(date_trunc('month', start_ts) AS DATE) AS month, lower(trim(incident_grp_txt)) AS g,
    greatest(epoch_us(end_ts) - epoch_us(start_ts), 0) AS us
  FROM security_records WHERE rec_knd_cd = 'INCIDENT' AND closed_ind = 'Y' AND end_ts IS NOT NULL
    AND lower(trim(incident_grp_txt)) IN ('central station condition', 'critical system issue', 'engagement issue', 'system condition')),
p AS (
  SELECT ban, month, count(*) AS n, count(*) FILTER (g = 'central station condition') AS central_station_cnt,
    count(*) FILTER (g = 'critical system issue') AS critical_system_cnt, count(*) FILTER (g = 'engagement issue') AS engagement_cnt,
    count(*) FILTER (g = 'system condition') AS system_cnt,
    coalesce(sum(us) FILTER (g = 'central station condition'), 0) // 3600000000 AS central_station_hours,
    coalesce(sum(us) FILTER (g = 'critical system issue'), 0) // 3600000000 AS critical_system_hours,
    coalesce(sum(us) FILTER (g = 'engagement issue'), 0) // 3600000000 AS engagement_hours,
    coalesce(sum(us) FILTER (g = 'system condition'), 0) // 3600000000 AS system_hours
  FROM i GROUP BY 1, 2)
SELECT p.* EXCLUDE (n), (SELECT CAST(sum(q.n) AS BIGINT) FROM p q WHERE q.ban = p.ban AND q.month BETWEEN p.month - INTERVAL 2 MONTH AND p.month) AS total_3m
FROM p
