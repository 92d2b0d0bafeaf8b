WITH h AS (SELECT DISTINCT hit_id, ban, device_typ FROM web_hits WHERE ban IS NOT NULL),
p AS (SELECT ban, device_typ, count(*) AS n_hits FROM h GROUP BY 1, 2)
SELECT ban, device_typ, n_hits, n_hits / sum(n_hits) OVER (PARTITION BY ban) AS share,
       CASE WHEN row_number() OVER (PARTITION BY ban ORDER BY n_hits DESC, device_typ ASC) = 1 THEN 1 ELSE 0 END AS dominant
FROM p
