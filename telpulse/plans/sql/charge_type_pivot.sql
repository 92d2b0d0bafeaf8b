WITH l AS (
  SELECT b.ban, date_trunc('month', b.bill_dt)::DATE AS month, upper(trim(c.chrg_typ_cd)) AS t, c.net_chrg_amt AS amt
  FROM bill_charges c JOIN bill_documents b ON b.bill_doc_id = c.bill_doc_id)
SELECT ban, month,
  CAST(coalesce(sum(amt) FILTER (WHERE t = 'DBT'), 0) AS DECIMAL(28,2)) AS dbt_amt,
  CAST(coalesce(sum(amt) FILTER (WHERE t = 'CRD'), 0) AS DECIMAL(28,2)) AS crd_amt,
  CAST(coalesce(sum(amt) FILTER (WHERE t = 'DSC'), 0) AS DECIMAL(28,2)) AS dsc_amt,
  CAST(coalesce(sum(amt) FILTER (WHERE t IS NULL OR t NOT IN ('DBT', 'CRD', 'DSC')), 0) AS DECIMAL(28,2)) AS other_amt,
  count(*) AS n_lines
FROM l GROUP BY 1, 2
