WITH s0 AS (
  SELECT ban, score FROM propensity_scores
  WHERE model_id = 'churn_12m_v3' AND score_dt = DATE '2024-04-01'
  QUALIFY row_number() OVER (PARTITION BY ban ORDER BY run_ts DESC, score DESC NULLS LAST) = 1),
lab AS (SELECT DISTINCT ban FROM deactivations WHERE vol = 1 AND deact_dt BETWEEN DATE '2024-04-01' AND DATE '2024-06-30'),
scored AS (
  SELECT s0.ban, s0.score, CASE WHEN lab.ban IS NOT NULL THEN 1 ELSE 0 END AS label
  FROM s0 LEFT JOIN lab ON lab.ban = s0.ban WHERE s0.score IS NOT NULL),
b AS (SELECT CAST(label AS INTEGER) AS label, CAST(least(floor(score * 100), 99) AS INTEGER) AS bin FROM scored),
c AS (SELECT label, bin, count(*) AS n FROM b GROUP BY label, bin)
SELECT label, bin, n, n / sum(n) OVER (PARTITION BY label) AS share FROM c
