WITH acc AS (SELECT DISTINCT ban FROM billing_accounts WHERE ban IS NOT NULL),
c AS (
  SELECT ban, count(DISTINCT part_dt) AS days, max(part_dt) AS last FROM call_sessions
  WHERE part_dt BETWEEN DATE '2021-07-01' AND DATE '2024-06-30' AND ban IS NOT NULL GROUP BY 1)
SELECT acc.ban, coalesce(c.days, 0) AS call_days,
       CAST(date_diff('day', c.last, DATE '2024-07-01') AS INTEGER) AS days_since_last,
       CASE WHEN c.ban IS NULL THEN 0 ELSE 1 END AS has_called
FROM acc LEFT JOIN c ON c.ban = acc.ban
