WITH h AS (SELECT DISTINCT hit_id, ban, CAST(event_ts AS DATE) AS d FROM web_hits),
f AS (SELECT count(DISTINCT d) AS feed FROM h)
SELECT ban, count(DISTINCT d) AS active_days, 100.0 * count(DISTINCT d) / (SELECT feed FROM f) AS consistency
FROM h WHERE ban IS NOT NULL GROUP BY 1
