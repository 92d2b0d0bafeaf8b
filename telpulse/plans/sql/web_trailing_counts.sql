WITH spine AS (SELECT DISTINCT ban, snap_dt AS ref_dt FROM product_instances WHERE upper(trim(stat_cd)) = 'A'),
h AS (
  SELECT DISTINCT hit_id, ban, event_ts, lower(regexp_extract(page_url, '^[^?]*', 0)) AS page, visitor_uuid
  FROM web_hits WHERE ban IS NOT NULL),
j AS (
  SELECT s.ban, s.ref_dt, h.*  EXCLUDE (ban) FROM spine s JOIN h ON h.ban = s.ban
  WHERE h.event_ts >= CAST(s.ref_dt - INTERVAL 90 DAY AS TIMESTAMP) AND h.event_ts < CAST(s.ref_dt AS TIMESTAMP)),
a AS (
  SELECT ban, ref_dt,
    count(*) FILTER (WHERE event_ts >= CAST(ref_dt - INTERVAL 7 DAY AS TIMESTAMP)) AS hits_7,
    count(*) FILTER (WHERE event_ts >= CAST(ref_dt - INTERVAL 30 DAY AS TIMESTAMP)) AS hits_30,
    count(*) AS hits_90,
    count(DISTINCT page) FILTER (WHERE event_ts >= CAST(ref_dt - INTERVAL 7 DAY AS TIMESTAMP)) AS pages_7,
    count(DISTINCT page) FILTER (WHERE event_ts >= CAST(ref_dt - INTERVAL 30 DAY AS TIMESTAMP)) AS pages_30,
    count(DISTINCT page) AS pages_90,
    count(DISTINCT visitor_uuid) FILTER (WHERE event_ts >= CAST(ref_dt - INTERVAL 7 DAY AS TIMESTAMP)) AS visitors_7,
    count(DISTINCT visitor_uuid) FILTER (WHERE event_ts >= CAST(ref_dt - INTERVAL 30 DAY AS TIMESTAMP)) AS visitors_30,
    count(DISTINCT visitor_uuid) AS visitors_90
  FROM j GROUP BY 1, 2)
SELECT s.ban, s.ref_dt,
  coalesce(hits_7, 0) AS hits_7, coalesce(hits_30, 0) AS hits_30, coalesce(hits_90, 0) AS hits_90,
  coalesce(pages_7, 0) AS pages_7, coalesce(pages_30, 0) AS pages_30, coalesce(pages_90, 0) AS pages_90,
  coalesce(visitors_7, 0) AS visitors_7, coalesce(visitors_30, 0) AS visitors_30, coalesce(visitors_90, 0) AS visitors_90
FROM spine s LEFT JOIN a ON a.ban = s.ban AND a.ref_dt = s.ref_dt
