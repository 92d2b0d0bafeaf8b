WITH act AS (
  SELECT ban, snap_dt, prod_instnc_id FROM product_instances WHERE upper(trim(stat_cd)) = 'A'),
cohort AS (SELECT DISTINCT ban FROM act WHERE snap_dt = DATE '2024-01-01'),
months AS (SELECT CAST(m AS DATE) AS month FROM range(DATE '2024-01-01', DATE '2024-07-01', INTERVAL 1 MONTH) t(m)),
held AS (SELECT ban, snap_dt AS month, count(DISTINCT prod_instnc_id) AS n FROM act GROUP BY 1, 2),
bills AS (
  SELECT ban, bill_dt, tot_inv_amt,
         row_number() OVER (PARTITION BY ban, bill_dt ORDER BY bill_doc_id DESC) AS r
  FROM bill_documents),
billed AS (
  SELECT ban, CAST(date_trunc('month', bill_dt) AS DATE) AS month, sum(CAST(tot_inv_amt AS DOUBLE)) AS amt, count(*) AS nb
  FROM bills WHERE r = 1 GROUP BY 1, 2)
SELECT c.ban, m.month,
       CASE WHEN h.n IS NULL THEN 0 ELSE 1 END AS present,
       coalesce(h.n, 0) AS n_products,
       coalesce(b.amt, 0.0) AS billed,
       CASE WHEN b.nb > 0 THEN 1 ELSE 0 END AS billed_flag
FROM cohort c CROSS JOIN months m
LEFT JOIN held h ON h.ban = c.ban AND h.month = m.month
LEFT JOIN billed b ON b.ban = c.ban AND b.month = m.month
