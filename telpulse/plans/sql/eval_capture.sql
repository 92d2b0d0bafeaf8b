WITH s0 AS (
  SELECT ban, score FROM propensity_scores
  WHERE model_id = 'churn_12m_v3' AND score_dt = DATE '2024-04-01'
  QUALIFY row_number() OVER (PARTITION BY ban ORDER BY run_ts DESC, score DESC NULLS LAST) = 1),
lab AS (SELECT DISTINCT ban FROM deactivations WHERE vol = 1 AND deact_dt BETWEEN DATE '2024-04-01' AND DATE '2024-06-30'),
scored AS (
  SELECT s0.ban, s0.score, CASE WHEN lab.ban IS NOT NULL THEN 1 ELSE 0 END AS label
  FROM s0 LEFT JOIN lab ON lab.ban = s0.ban WHERE s0.score IS NOT NULL),
cur AS (
  SELECT ban, province FROM billing_accounts WHERE CAST(eff_end_ts AS DATE) = DATE '9999-12-31'
  QUALIFY row_number() OVER (PARTITION BY ban ORDER BY acct_ver_id) = 1),
seg AS (
  SELECT 'ALL' AS segment, ban, score, label FROM scored
  UNION ALL
  SELECT coalesce(upper(trim(cur.province)), 'UNKNOWN'), s.ban, s.score, s.label
  FROM scored s LEFT JOIN cur ON cur.ban = s.ban),
v AS (SELECT *, ntile(20) OVER (PARTITION BY segment ORDER BY score DESC, ban ASC) AS ventile FROM seg),
per AS (SELECT segment, ventile, count(*) AS n, sum(label) AS positives FROM v GROUP BY 1, 2),
c AS (
  SELECT *, sum(n) OVER (PARTITION BY segment ORDER BY ventile) AS cn,
         sum(positives) OVER (PARTITION BY segment ORDER BY ventile) AS cp,
         sum(n) OVER (PARTITION BY segment) AS sn, sum(positives) OVER (PARTITION BY segment) AS sp
  FROM per)
SELECT segment, CAST(ventile AS INTEGER) AS ventile, n, CAST(positives AS BIGINT) AS positives,
       positives / n AS rate,
       CASE WHEN sp > 0 THEN (positives / n) / (sp / sn) END AS lift,
       CASE WHEN sp > 0 THEN (cp / cn) / (sp / sn) END AS cum_lift,
       CASE WHEN sp > 0 THEN cp / sp END AS capture
FROM c
