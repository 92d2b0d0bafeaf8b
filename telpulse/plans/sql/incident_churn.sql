WITH b AS (
  SELECT DISTINCT ban, prod_instnc_id FROM product_instances
  WHERE snap_dt = DATE '2024-03-01' AND upper(trim(prod_typ_cd)) = 'SHS' AND upper(trim(stat_cd)) = 'A'),
c AS (
  SELECT prod_instnc_id FROM deactivations WHERE deact_dt BETWEEN DATE '2024-04-01' AND DATE '2024-06-30'
  UNION SELECT prod_instnc_id FROM product_instances
  WHERE upper(trim(stat_cd)) = 'C' AND stat_dt BETWEEN DATE '2024-04-01' AND DATE '2024-06-30'),
a AS (SELECT ban, max(CASE WHEN prod_instnc_id IN (SELECT * FROM c) THEN 1 ELSE 0 END) AS gone FROM b GROUP BY 1),
i AS (
  SELECT DISTINCT rec_id, ban, coalesce(nullif(lower(trim(incident_grp_txt)), ''), 'unknown') AS g FROM security_records
  WHERE rec_knd_cd = 'INCIDENT' AND CAST(start_ts AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-03-31')
SELECT coalesce(g, 'none') AS incident_grp, count(rec_id) AS incidents, count(DISTINCT a.ban) AS accounts,
  count(DISTINCT CASE WHEN gone = 1 THEN a.ban END) AS churned, 100.0 * churned / accounts AS churn_rate
FROM a LEFT JOIN i ON i.ban = a.ban GROUP BY 1
