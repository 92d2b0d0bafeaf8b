WITH spine AS (SELECT DISTINCT ban, snap_dt AS ref_dt FROM product_instances WHERE upper(trim(stat_cd)) = 'A'),
u AS (
  SELECT DISTINCT ON (rec_id) rec_id, imsi_num, start_dt AS day, coalesce(usage_cnt, 0) AS cnt, coalesce(bytes_in, 0) AS dl,
    coalesce(bytes_out, 0) AS ul,
    CASE WHEN lower(trim(tier_1)) = 'news' THEN 'news' WHEN lower(trim(tier_2)) = 'sports' THEN 'sports'
         WHEN lower(trim(tier_2)) = 'tv and movies' THEN 'tv' END AS cat
  FROM sim_records WHERE rec_knd_cd = 'USAGE'),
owned AS (
  SELECT DISTINCT u.*, h.ban FROM u JOIN sim_records h ON h.rec_knd_cd = 'HOLDER' AND h.imsi_num = u.imsi_num
    AND u.day >= h.start_dt AND u.day <= coalesce(h.end_dt, DATE '9999-12-31'))
SELECT s.ban, s.ref_dt,
  CAST(sum(cnt) FILTER (cat = 'news') AS BIGINT) AS news_cnt, CAST(sum(dl) FILTER (cat = 'news') AS BIGINT) AS news_dl,
  CAST(sum(ul) FILTER (cat = 'news') AS BIGINT) AS news_ul,
  CAST(sum(cnt) FILTER (cat = 'sports') AS BIGINT) AS sports_cnt, CAST(sum(dl) FILTER (cat = 'sports') AS BIGINT) AS sports_dl,
  CAST(sum(ul) FILTER (cat = 'sports') AS BIGINT) AS sports_ul,
  CAST(sum(cnt) FILTER (cat = 'tv') AS BIGINT) AS tv_cnt, CAST(sum(dl) FILTER (cat = 'tv') AS BIGINT) AS tv_dl,
  CAST(sum(ul) FILTER (cat = 'tv') AS BIGINT) AS tv_ul
FROM spine s LEFT JOIN owned o ON o.ban = s.ban AND o.day BETWEEN s.ref_dt - 28 AND s.ref_dt - 1
GROUP BY 1, 2
