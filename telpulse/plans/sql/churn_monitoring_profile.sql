WITH b AS (SELECT * FROM bill_documents WHERE date_trunc('month', bill_dt) = DATE '2024-06-01'),
num AS (
  SELECT 'bill_doc_id' AS column_name, bill_doc_id::DOUBLE AS v FROM b
  UNION ALL SELECT 'ban', ban::DOUBLE FROM b
  UNION ALL SELECT 'bill_cycle_cd', bill_cycle_cd::DOUBLE FROM b
  UNION ALL SELECT 'tot_inv_amt', tot_inv_amt::DOUBLE FROM b
  UNION ALL SELECT 'tot_tax_inv_amt', tot_tax_inv_amt::DOUBLE FROM b)
SELECT column_name, count(*) AS n_rows, count(v) AS n_non_null, (count(*) - count(v)) / count(*) AS null_share,
       avg(v) AS mean, stddev_pop(v) AS stddev, count(*) FILTER (WHERE v = 0) AS n_zero, min(v) AS min,
       quantile_cont(v, 0.5) AS median, max(v) AS max, CAST(NULL AS BIGINT) AS n_distinct, CAST(NULL AS INTEGER) AS max_len
FROM num GROUP BY 1
UNION ALL
SELECT 'bill_dt', count(*), count(bill_dt), (count(*) - count(bill_dt)) / count(*), NULL, NULL, NULL, NULL, NULL, NULL,
       count(DISTINCT bill_dt), NULL
FROM b
