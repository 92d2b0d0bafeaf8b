WITH f AS ({{billing_stats_features}}),
caps AS (
  SELECT quantile_cont(bill_mean, 0.01) AS m_lo, quantile_cont(bill_mean, 0.99) AS m_hi,
         quantile_cont(bill_std, 0.01) AS s_lo, quantile_cont(bill_std, 0.99) AS s_hi
  FROM f WHERE ref_dt < DATE '2024-01-01'),
c AS (
  SELECT f.ban, f.ref_dt, f.bill_mean AS m, f.bill_std AS s,
         least(greatest(f.bill_mean, caps.m_lo), caps.m_hi) AS bill_mean,
         least(greatest(f.bill_std, caps.s_lo), caps.s_hi) AS bill_std
  FROM f CROSS JOIN caps WHERE f.ref_dt = DATE '2024-05-01')
SELECT ban, ref_dt, bill_mean, bill_std,
       CASE WHEN coalesce(bill_mean <> m, false) OR coalesce(bill_std <> s, false) THEN 1 ELSE 0 END AS capped
FROM c
