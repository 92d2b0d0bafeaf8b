SELECT ban IS NOT NULL AS has_ban, coalesce(trim(visitor_uuid) <> '', false) AS has_visitor,
       count(*) AS n, count(*) / (SELECT count(*) FROM web_hits) AS share
FROM web_hits GROUP BY 1, 2
