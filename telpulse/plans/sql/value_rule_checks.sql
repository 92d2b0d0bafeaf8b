WITH c AS (
SELECT 'propensity_scores' AS table_name, 'score_in_unit_range' AS rule, count(*) AS n_rows, count(*) FILTER (WHERE NOT coalesce((score IS NULL OR score BETWEEN 0 AND 1), false)) AS n_failed FROM propensity_scores
UNION ALL
SELECT 'bill_documents' AS table_name, 'total_not_negative' AS rule, count(*) AS n_rows, count(*) FILTER (WHERE NOT coalesce((tot_inv_amt >= 0), false)) AS n_failed FROM bill_documents
UNION ALL
SELECT 'bill_documents' AS table_name, 'tax_within_total' AS rule, count(*) AS n_rows, count(*) FILTER (WHERE NOT coalesce((tot_tax_inv_amt <= tot_inv_amt), false)) AS n_failed FROM bill_documents
UNION ALL
SELECT 'web_hits' AS table_name, 'arrival_after_event' AS rule, count(*) AS n_rows, count(*) FILTER (WHERE NOT coalesce((ingest_ts >= event_ts), false)) AS n_failed FROM web_hits
UNION ALL
SELECT 'product_instances' AS table_name, 'speed_within_line_max' AS rule, count(*) AS n_rows, count(*) FILTER (WHERE NOT coalesce((speed_mbps IS NULL OR max_speed_mbps IS NULL OR speed_mbps <= max_speed_mbps), false)) AS n_failed FROM product_instances
UNION ALL
SELECT 'deactivations' AS table_name, 'one_churn_flag' AS rule, count(*) AS n_rows, count(*) FILTER (WHERE NOT coalesce((vol + invol = 1), false)) AS n_failed FROM deactivations
UNION ALL
SELECT 'campaign_contacts' AS table_name, 'flags_binary' AS rule, count(*) AS n_rows, count(*) FILTER (WHERE NOT coalesce((coalesce(opened, 0) IN (0, 1) AND coalesce(clicked, 0) IN (0, 1) AND coalesce(converted, 0) IN (0, 1)), false)) AS n_failed FROM campaign_contacts)
SELECT table_name, rule, n_rows, n_failed, CASE WHEN n_rows > 0 THEN n_failed / n_rows END AS share FROM c
