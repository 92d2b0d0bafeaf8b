WITH s0 AS (
  SELECT ban, score FROM propensity_scores
  WHERE model_id = 'churn_12m_v3' AND score_dt = DATE '2024-04-01'
  QUALIFY row_number() OVER (PARTITION BY ban ORDER BY run_ts DESC, score DESC NULLS LAST) = 1),
lab AS (SELECT DISTINCT ban FROM deactivations WHERE vol = 1 AND deact_dt BETWEEN DATE '2024-04-01' AND DATE '2024-06-30'),
scored AS (
  SELECT s0.ban, s0.score, CASE WHEN lab.ban IS NOT NULL THEN 1 ELSE 0 END AS label
  FROM s0 LEFT JOIN lab ON lab.ban = s0.ban WHERE s0.score IS NOT NULL),
per AS (SELECT score, sum(label) AS pos, sum(1 - label) AS neg FROM scored GROUP BY 1),
cum AS (SELECT score, sum(pos) OVER (ORDER BY score DESC) AS tp, sum(neg) OVER (ORDER BY score DESC) AS fp FROM per),
t AS (SELECT sum(label) AS p, sum(1 - label) AS n FROM scored)
SELECT score AS threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
  CASE WHEN p > 0 THEN tp / p END AS tpr, CASE WHEN n > 0 THEN fp / n END AS fpr, tp / (tp + fp) AS precision
FROM cum, t
