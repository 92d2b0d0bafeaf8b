WITH b AS (
  SELECT ban, date_diff('month', date_trunc('month', bill_dt), DATE '2024-06-01') AS k, tot_inv_amt::DOUBLE AS a
  FROM bill_documents WHERE bill_dt >= DATE '2023-12-01' AND bill_dt < DATE '2024-06-01')
SELECT ban,
  coalesce(max(a) FILTER (WHERE k = 1), 0) AS bill_m1, coalesce(max(a) FILTER (WHERE k = 2), 0) AS bill_m2,
  coalesce(max(a) FILTER (WHERE k = 3), 0) AS bill_m3, coalesce(max(a) FILTER (WHERE k = 4), 0) AS bill_m4,
  coalesce(max(a) FILTER (WHERE k = 5), 0) AS bill_m5, coalesce(max(a) FILTER (WHERE k = 6), 0) AS bill_m6
FROM b GROUP BY ban
