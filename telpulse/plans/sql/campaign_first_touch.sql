WITH cohort AS (
  SELECT DISTINCT ban FROM product_instances
  WHERE upper(trim(stat_cd)) = 'A' AND snap_dt = DATE '2024-05-01'),
ch AS (SELECT * FROM (VALUES ('EMAIL'), ('SMS'), ('DIGITAL'), ('AGENT')) v(channel_cd)),
c AS (
  SELECT ban, channel_cd, CAST(contact_ts AS DATE) AS day,
         (coalesce(opened, 0) = 1 OR coalesce(clicked, 0) = 1 OR coalesce(converted, 0) = 1
          OR (channel_cd = 'AGENT' AND upper(trim(disposition)) IS NOT NULL
              AND upper(trim(disposition)) <> 'IGNORED')) AS reached
  FROM campaign_contacts
  WHERE CAST(contact_ts AS DATE) BETWEEN DATE '2024-05-01' AND DATE '2024-06-30'),
agg AS (
  SELECT ban, channel_cd, min(day) AS t, min(CASE WHEN reached THEN day END) AS r
  FROM c GROUP BY 1, 2)
SELECT k.ban, ch.channel_cd,
       coalesce(a.t, DATE '1900-01-01') AS first_targeted,
       coalesce(a.r, DATE '1900-01-01') AS first_reached
FROM cohort k CROSS JOIN ch LEFT JOIN agg a ON a.ban = k.ban AND a.channel_cd = ch.channel_cd
