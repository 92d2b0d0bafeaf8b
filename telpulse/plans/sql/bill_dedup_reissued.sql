SELECT bill_doc_id, ban, bill_dt, bill_cycle_cd, tot_inv_amt, tot_tax_inv_amt, n_versions FROM (
  SELECT *, row_number() OVER (PARTITION BY ban, bill_dt ORDER BY bill_doc_id DESC) AS rn,
         count(*) OVER (PARTITION BY ban, bill_dt) AS n_versions
  FROM bill_documents) WHERE rn = 1
