WITH h AS (
  SELECT DISTINCT ON (hit_id) hit_id, visitor_uuid, ban, CAST(event_ts AS DATE) AS day, lower(page_url) AS u FROM web_hits
  WHERE CAST(event_ts AS DATE) BETWEEN DATE '2024-04-02' AND DATE '2024-06-30'),
b AS (SELECT DISTINCT visitor_uuid, day, ban FROM h WHERE ban IS NOT NULL),
credited AS (
  SELECT ban, visitor_uuid, u, 0 AS anon FROM h WHERE ban IS NOT NULL
  UNION ALL SELECT b.ban, h.visitor_uuid, h.u, 1 FROM h JOIN b ON b.visitor_uuid = h.visitor_uuid AND b.day = h.day WHERE h.ban IS NULL)
SELECT ban, count(DISTINCT visitor_uuid) AS visitors, count(*) AS hits, CAST(sum(anon) AS BIGINT) AS anonymous_hits,
  count(*) FILTER ((u LIKE '%internet%' OR u LIKE '%fibre%') AND u NOT LIKE '%mobile-internet%') AS internet_hits,
  count(*) FILTER (u LIKE '%/tv%') AS tv_hits
FROM credited WHERE u NOT LIKE '%authorization%' AND u NOT LIKE '%/oauth%' GROUP BY 1
