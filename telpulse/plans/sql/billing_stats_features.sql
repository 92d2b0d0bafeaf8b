WITH spine AS (SELECT DISTINCT ban, snap_dt AS ref_dt FROM product_instances WHERE upper(trim(stat_cd)) = 'A'),
b AS (
  SELECT * FROM bill_documents
  QUALIFY row_number() OVER (PARTITION BY ban, bill_dt ORDER BY bill_doc_id DESC) = 1),
m AS (
  SELECT ban, date_trunc('month', bill_dt)::DATE AS month, sum(tot_inv_amt)::DOUBLE AS sub
  FROM b WHERE tot_inv_amt IS NOT NULL GROUP BY 1, 2),
j AS (
  SELECT s.ban, s.ref_dt, m.month, m.sub FROM spine s JOIN m ON m.ban = s.ban
  WHERE m.sub > 0 AND m.month >= s.ref_dt - INTERVAL 12 MONTH AND m.month < date_trunc('month', s.ref_dt)),
a AS (
  SELECT ban, ref_dt, count(*) AS n, avg(sub) AS mean, stddev_samp(sub) AS sd, arg_max(sub, month) AS last
  FROM j GROUP BY 1, 2)
SELECT s.ban, s.ref_dt, CAST(coalesce(a.n, 0) AS INTEGER) AS n_months, a.mean AS bill_mean, a.sd AS bill_std,
       CASE WHEN a.sd IS NOT NULL AND a.sd <> 0 THEN (a.last - a.mean) / a.sd END AS last_z
FROM spine s LEFT JOIN a ON a.ban = s.ban AND a.ref_dt = s.ref_dt
