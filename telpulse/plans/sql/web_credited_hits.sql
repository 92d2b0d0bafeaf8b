WITH h AS (
  SELECT DISTINCT hit_id, ban, CASE WHEN trim(visitor_uuid) <> '' THEN visitor_uuid END AS v, CAST(event_ts AS DATE) AS day
  FROM web_hits),
logins AS (SELECT v, day, ban, count(*) AS n FROM h WHERE ban IS NOT NULL AND v IS NOT NULL GROUP BY 1, 2, 3),
owners AS (
  SELECT v, day, ban FROM logins
  QUALIFY row_number() OVER (PARTITION BY v, day ORDER BY n DESC, ban) = 1),
credited AS (
  SELECT ban, day, 1 AS known FROM h WHERE ban IS NOT NULL
  UNION ALL
  SELECT o.ban, h.day, 0 FROM h JOIN owners o ON o.v = h.v AND o.day = h.day WHERE h.ban IS NULL)
SELECT ban, day, CAST(sum(known) AS BIGINT) AS logged_in_hits, CAST(sum(1 - known) AS BIGINT) AS anonymous_hits
FROM credited GROUP BY 1, 2
