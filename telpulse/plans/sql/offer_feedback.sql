WITH c AS (
  SELECT DISTINCT * FROM campaign_contacts
  WHERE channel_cd IN ('DIGITAL', 'AGENT') AND offer_code IS NOT NULL
    AND contact_ts >= TIMESTAMP '2024-04-02 00:00:00' AND contact_ts < TIMESTAMP '2024-07-01 00:00:00'),
g AS (
  SELECT ban, offer_code, count(*) AS n_shown,
    max(CASE WHEN upper(trim(disposition)) = 'ACCEPTED' OR coalesce(converted, 0) = 1 THEN 1 ELSE 0 END) AS hi,
    arg_max(upper(trim(disposition)), (contact_ts, contact_id)) AS last_d, max(contact_ts) AS last_ts,
    max(CASE WHEN coalesce(converted, 0) = 1 THEN 1 ELSE 0 END) AS conv,
    max(CASE WHEN coalesce(clicked, 0) = 1 THEN contact_ts END) AS last_click
  FROM c GROUP BY 1, 2)
SELECT ban, offer_code, n_shown, CAST(hi AS INTEGER) AS highly_interested,
  CAST(CASE WHEN hi = 0 AND (
      (last_d IN ('IGNORED', 'DECLINED') AND last_ts < TIMESTAMP '2024-07-01 00:00:00' - INTERVAL 7 DAY)
      OR (last_click IS NOT NULL AND conv = 0 AND last_click < TIMESTAMP '2024-07-01 00:00:00' - INTERVAL 3 DAY))
    THEN 1 ELSE 0 END AS INTEGER) AS not_interested
FROM g
