WITH eligible AS (
  SELECT DISTINCT ban FROM product_instances
  WHERE upper(trim(stat_cd)) = 'A' AND snap_dt = DATE '2024-05-01'),
treated AS (SELECT DISTINCT ban FROM campaign_contacts WHERE camp_cd = 'CMP2405'),
arms AS (
  SELECT e.ban, CASE WHEN t.ban IS NOT NULL THEN 'treatment' ELSE 'control' END AS arm
  FROM eligible e LEFT JOIN treated t ON e.ban = t.ban),
b AS (
  SELECT * FROM bill_documents
  QUALIFY row_number() OVER (PARTITION BY ban, bill_dt ORDER BY bill_doc_id DESC) = 1)
SELECT a.arm, date_trunc('month', b.bill_dt)::DATE AS month,
       sum(b.tot_inv_amt) AS revenue, count(DISTINCT b.ban) AS billed_accounts,
       sum(b.tot_inv_amt)::DOUBLE / count(DISTINCT b.ban) AS arpu
FROM b JOIN arms a ON a.ban = b.ban
WHERE b.tot_inv_amt IS NOT NULL AND b.bill_dt BETWEEN DATE '2024-04-01' AND DATE '2024-06-30'
GROUP BY 1, 2
