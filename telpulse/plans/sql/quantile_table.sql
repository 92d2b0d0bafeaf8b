WITH v AS (
  SELECT 'bill_total' AS column_name, tot_inv_amt::DOUBLE AS v FROM bill_documents WHERE tot_inv_amt IS NOT NULL
  UNION ALL
  SELECT 'mthly_charge', mthly_chrg_amt FROM product_instances
  WHERE snap_dt = DATE '2024-05-01' AND upper(trim(stat_cd)) = 'A' AND mthly_chrg_amt IS NOT NULL),
q AS (SELECT column_name, quantile_cont(v, [0.1, 0.25, 0.5, 0.75, 0.9]) AS qs FROM v GROUP BY 1)
SELECT column_name, [0.1, 0.25, 0.5, 0.75, 0.9][i] AS prob, qs[i] AS value
FROM q, range(1, 6) r(i)
