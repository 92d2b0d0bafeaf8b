WITH acc AS (SELECT DISTINCT ban FROM billing_accounts),
docs AS (SELECT DISTINCT bill_doc_id FROM bill_documents),
c AS (
  SELECT 'charges_without_bill' AS check_name, count(*) AS n_checked,
         count(*) FILTER (WHERE bill_doc_id NOT IN (SELECT bill_doc_id FROM docs)) AS n_missing
  FROM bill_charges WHERE bill_doc_id IS NOT NULL
  UNION ALL
  SELECT 'bills_without_account', count(*), count(*) FILTER (WHERE ban NOT IN (SELECT ban FROM acc WHERE ban IS NOT NULL))
  FROM bill_documents WHERE ban IS NOT NULL
  UNION ALL
  SELECT 'hits_without_account', count(*), count(*) FILTER (WHERE ban NOT IN (SELECT ban FROM acc WHERE ban IS NOT NULL))
  FROM web_hits WHERE ban IS NOT NULL
  UNION ALL
  SELECT 'calls_without_account', count(*), count(*) FILTER (WHERE ban NOT IN (SELECT ban FROM acc WHERE ban IS NOT NULL))
  FROM call_sessions WHERE ban IS NOT NULL
  UNION ALL
  SELECT 'contacts_without_account', count(*), count(*) FILTER (WHERE ban NOT IN (SELECT ban FROM acc WHERE ban IS NOT NULL))
  FROM campaign_contacts WHERE ban IS NOT NULL)
SELECT check_name, n_checked, n_missing, n_missing / nullif(n_checked, 0) AS share FROM c
