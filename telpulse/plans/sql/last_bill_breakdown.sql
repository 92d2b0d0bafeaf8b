WITH last AS (
  SELECT ban, bill_doc_id FROM bill_documents
  WHERE bill_dt BETWEEN DATE '2023-06-01' AND DATE '2024-05-31'
  QUALIFY row_number() OVER (PARTITION BY ban ORDER BY bill_dt DESC, bill_doc_id DESC) = 1),
l AS (
  SELECT last.ban, last.bill_doc_id, coalesce(upper(trim(c.srvc_resrc_typ_cd)), 'UNKNOWN') AS product,
         upper(trim(c.chrg_typ_cd)) AS t, c.net_chrg_amt AS amt
  FROM last JOIN bill_charges c ON c.bill_doc_id = last.bill_doc_id),
a AS (
  SELECT ban, bill_doc_id, product,
    CAST(coalesce(sum(amt) FILTER (WHERE t = 'DBT'), 0) AS DECIMAL(18,2)) AS debit_amt,
    CAST(coalesce(sum(amt) FILTER (WHERE t = 'CRD'), 0) AS DECIMAL(18,2)) AS credit_amt,
    CAST(coalesce(sum(amt) FILTER (WHERE t = 'DSC'), 0) AS DECIMAL(18,2)) AS discount_amt,
    CAST(coalesce(sum(amt), 0) AS DECIMAL(18,2)) AS net_amt
  FROM l GROUP BY 1, 2, 3)
SELECT *, least(greatest(-discount_amt::DOUBLE / CASE WHEN debit_amt <> 0 THEN debit_amt::DOUBLE ELSE 1.0 END, 0.0), 1.0) AS discount_pct
FROM a
