WITH refs AS (
  SELECT 'bills_without_account' AS check_name, ban FROM bill_documents
  UNION ALL SELECT 'hits_without_account', ban FROM web_hits
  UNION ALL SELECT 'calls_without_account', ban FROM call_sessions
  UNION ALL SELECT 'contacts_without_account', ban FROM campaign_contacts)
SELECT check_name, ban AS key, count(*) AS n_rows FROM refs
WHERE ban IS NOT NULL AND NOT EXISTS (SELECT 1 FROM billing_accounts b WHERE b.ban = refs.ban) GROUP BY 1, 2
UNION ALL
SELECT 'charges_without_bill', bill_doc_id, count(*) FROM bill_charges c
WHERE bill_doc_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bill_documents d WHERE d.bill_doc_id = c.bill_doc_id) GROUP BY 2
