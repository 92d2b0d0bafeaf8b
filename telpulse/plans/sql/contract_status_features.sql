WITH a AS (
  SELECT * FROM product_instances WHERE upper(trim(stat_cd)) = 'A'
  QUALIFY row_number() OVER (PARTITION BY snap_dt, prod_instnc_id ORDER BY snap_id) = 1),
b AS (
  SELECT prod_instnc_id, snap_dt, ban, CAST(date_diff('day', CAST(actvn_ts AS DATE), snap_dt) AS INTEGER) AS tenure_days,
    CAST(CASE WHEN CAST(cntrct_end_ts AS DATE) IN (DATE '9999-12-31', DATE '1900-01-01') THEN NULL
         ELSE date_diff('day', snap_dt, CAST(cntrct_end_ts AS DATE)) END AS INTEGER) AS days_to_end
  FROM a)
SELECT prod_instnc_id, snap_dt, ban, tenure_days,
  CASE WHEN tenure_days < 365 THEN '<1y' WHEN tenure_days < 730 THEN '1-2y' WHEN tenure_days < 1826 THEN '2-5y' ELSE '5y+' END AS tenure_band,
  days_to_end,
  CASE WHEN days_to_end IS NULL THEN 'no_term' WHEN days_to_end < 0 THEN 'expired'
       WHEN days_to_end <= 150 THEN 'expiring_soon' ELSE 'contracted' END AS contract_status,
  CASE WHEN tenure_days < 90 THEN 1 ELSE 0 END AS new_account
FROM b
