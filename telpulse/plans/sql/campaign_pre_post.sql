WITH eligible AS (
  SELECT DISTINCT ban FROM product_instances
  WHERE upper(trim(stat_cd)) = 'A' AND snap_dt = DATE '2024-05-01'),
treated AS (SELECT DISTINCT ban FROM campaign_contacts WHERE camp_cd = 'CMP2405'),
arms AS (
  SELECT e.ban, CASE WHEN t.ban IS NOT NULL THEN 'treatment' ELSE 'control' END AS arm
  FROM eligible e LEFT JOIN treated t ON e.ban = t.ban),
periods AS (SELECT * FROM (VALUES ('pre', DATE '2024-05-01'), ('post', DATE '2024-06-01')) v(period, at_dt)),
b AS (
  SELECT * FROM bill_documents
  QUALIFY row_number() OVER (PARTITION BY ban, bill_dt ORDER BY bill_doc_id DESC) = 1),
per_ban AS (
  SELECT a.arm, p.period, a.ban,
    (SELECT count(*) FROM product_instances x
      WHERE x.ban = a.ban AND x.snap_dt = p.at_dt AND upper(trim(x.stat_cd)) = 'A') > 0 AS is_active,
    (SELECT count(DISTINCT x.prod_instnc_id) FROM product_instances x
      WHERE x.ban = a.ban AND x.snap_dt = p.at_dt AND upper(trim(x.stat_cd)) = 'A') AS n_inst,
    EXISTS (SELECT 1 FROM deactivations z WHERE z.ban = a.ban AND z.vol = 1
            AND z.deact_dt >= p.at_dt - INTERVAL 30 DAY AND z.deact_dt < p.at_dt) AS churned,
    (SELECT sum(tot_inv_amt) FROM b WHERE b.ban = a.ban
            AND b.bill_dt >= p.at_dt - INTERVAL 30 DAY AND b.bill_dt < p.at_dt) AS rev
  FROM arms a CROSS JOIN periods p)
SELECT arm, period, count(*) AS n_cohort,
       avg(CASE WHEN is_active THEN 1.0 ELSE 0.0 END) AS active_share,
       sum(CASE WHEN churned THEN 1 ELSE 0 END) AS churned,
       coalesce(sum(rev), 0)::DOUBLE / count(*) AS revenue_30d,
       avg(n_inst) AS mean_products
FROM per_ban GROUP BY 1, 2
