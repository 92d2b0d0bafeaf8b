WITH e AS (
  SELECT ban, 'call' AS event_type, CAST(sess_id AS VARCHAR) AS id, CAST(start_ts AS DATE) AS day FROM call_sessions
  UNION ALL
  SELECT ban, 'web' AS event_type, CAST(hit_id AS VARCHAR) AS id, CAST(event_ts AS DATE) AS day FROM web_hits
  UNION ALL
  SELECT ban, 'contact' AS event_type, CAST(contact_id AS VARCHAR) AS id, CAST(contact_ts AS DATE) AS day FROM campaign_contacts
  UNION ALL
  SELECT ban, 'bill' AS event_type, CAST(bill_doc_id AS VARCHAR) AS id, CAST(bill_dt AS DATE) AS day FROM bill_documents
  UNION ALL
  SELECT ban, 'order' AS event_type, CAST(ord_item_id AS VARCHAR) AS id, CAST(ord_ts AS DATE) AS day FROM order_items
  UNION ALL
  SELECT ban, 'payment' AS event_type, CAST(pymt_id AS VARCHAR) AS id, CAST(pymt_dt AS DATE) AS day FROM payments
  UNION ALL
  SELECT ban, 'deactivation' AS event_type, CAST(prod_instnc_id AS VARCHAR) AS id, CAST(deact_dt AS DATE) AS day FROM deactivations
  UNION ALL
  SELECT ban, 'incident' AS event_type, CAST(rec_id AS VARCHAR) AS id, CAST(start_ts AS DATE) AS day FROM security_records WHERE rec_knd_cd = 'INCIDENT')
SELECT ban, CAST(date_trunc('month', day) AS DATE) AS month, event_type, count(DISTINCT id) AS n_events, count(DISTINCT day) AS active_days
FROM e WHERE ban IS NOT NULL AND day IS NOT NULL GROUP BY 1, 2, 3
