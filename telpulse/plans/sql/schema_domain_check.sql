WITH l AS (
  SELECT eff_start_ts < TIMESTAMP '2024-01-01 00:00:00' AS base, c.column_name, c.value
  FROM billing_accounts,
  LATERAL (VALUES ('province', province), ('cr_risk_txt', cr_risk_txt), ('ebill_ind', ebill_ind), ('lang_cd', lang_cd),
                  ('pay_mthd_cd', pay_mthd_cd), ('acct_typ_cd', acct_typ_cd)) c(column_name, value)),
dom AS (SELECT DISTINCT column_name, value FROM l WHERE base AND value IS NOT NULL),
unexpected AS (
  SELECT column_name, value, count(*) AS n_rows, 'unexpected value' AS short_description FROM l
  WHERE NOT base AND value IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dom WHERE dom.column_name = l.column_name AND dom.value = l.value)
  GROUP BY 1, 2),
ns AS (
  SELECT column_name, avg(CASE WHEN value IS NULL THEN 1.0 ELSE 0.0 END) FILTER (WHERE base) AS b,
         avg(CASE WHEN value IS NULL THEN 1.0 ELSE 0.0 END) FILTER (WHERE NOT base) AS c,
         count(*) FILTER (WHERE NOT base AND value IS NULL) AS nc
  FROM l GROUP BY 1)
SELECT * FROM unexpected
UNION ALL
SELECT column_name, NULL, nc, 'null share rose' FROM ns WHERE c > b + 0.01
