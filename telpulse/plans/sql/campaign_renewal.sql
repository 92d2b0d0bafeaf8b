WITH cohort AS (SELECT DISTINCT ban FROM campaign_contacts WHERE camp_cd = 'CMP2401'),
e AS (
  SELECT DISTINCT snap_dt, ban, prod_instnc_id,
         CASE WHEN CAST(cntrct_end_ts AS DATE) IN (DATE '9999-12-31', DATE '1900-01-01') THEN NULL
              ELSE CAST(cntrct_end_ts AS DATE) END AS e
  FROM product_instances WHERE snap_dt IN (DATE '2024-01-01', DATE '2024-05-01')),
pairs AS (
  SELECT a.ban, a.prod_instnc_id, a.e AS e1, b.e AS e2
  FROM e a JOIN e b ON a.ban = b.ban AND a.prod_instnc_id = b.prod_instnc_id
  WHERE a.snap_dt = DATE '2024-01-01' AND b.snap_dt = DATE '2024-05-01')
SELECT c.ban, count(DISTINCT p.prod_instnc_id) AS n_products,
       CAST(coalesce(max(CASE WHEN date_diff('day', p.e1, p.e2) >= 350 THEN 1 ELSE 0 END), 0) AS INTEGER) AS renewed
FROM cohort c LEFT JOIN pairs p ON p.ban = c.ban
GROUP BY 1
