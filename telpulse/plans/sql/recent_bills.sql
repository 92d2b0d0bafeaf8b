WITH b AS (
  SELECT * FROM bill_documents
  QUALIFY row_number() OVER (PARTITION BY ban, bill_dt ORDER BY bill_doc_id DESC) = 1),
m AS (
  SELECT ban, CAST(date_trunc('month', bill_dt) AS DATE) AS month, CAST(sum(tot_inv_amt) AS DOUBLE) AS amt
  FROM b WHERE tot_inv_amt IS NOT NULL GROUP BY 1, 2),
r AS (
  SELECT *, row_number() OVER (PARTITION BY ban ORDER BY month DESC) AS rn
  FROM m WHERE month < DATE '2024-06-01')
SELECT ban,
  max(amt) FILTER (WHERE rn = 1) AS bill_1, max(amt) FILTER (WHERE rn = 2) AS bill_2,
  max(amt) FILTER (WHERE rn = 3) AS bill_3, max(amt) FILTER (WHERE rn = 4) AS bill_4,
  max(amt) FILTER (WHERE rn = 5) AS bill_5, count(*) AS n_months,
  CASE WHEN count(*) >= 2 THEN avg(amt) END AS recent_mean
FROM r WHERE rn <= 5 GROUP BY ban
