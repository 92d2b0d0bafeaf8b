WITH s0 AS (
  SELECT ban, score FROM propensity_scores
  WHERE model_id = 'churn_12m_v3' AND score_dt = DATE '2024-04-01'
  QUALIFY row_number() OVER (PARTITION BY ban ORDER BY run_ts DESC, score DESC NULLS LAST) = 1),
lab AS (SELECT DISTINCT ban FROM deactivations WHERE vol = 1 AND deact_dt BETWEEN DATE '2024-04-01' AND DATE '2024-06-30'),
scored AS (
  SELECT s0.ban, s0.score, CASE WHEN lab.ban IS NOT NULL THEN 1 ELSE 0 END AS label
  FROM s0 LEFT JOIN lab ON lab.ban = s0.ban WHERE s0.score IS NOT NULL),
c AS (
  SELECT count(*) FILTER (WHERE score >= 0.5 AND label = 1) AS tp,
         count(*) FILTER (WHERE score >= 0.5 AND label = 0) AS fp,
         count(*) FILTER (WHERE score < 0.5 AND label = 0) AS tn,
         count(*) FILTER (WHERE score < 0.5 AND label = 1) AS fn
  FROM scored),
m AS (
  SELECT *, (tp + tn) / nullif(tp + fp + tn + fn, 0) AS accuracy,
         tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall FROM c)
SELECT tp, fp, tn, fn, accuracy, precision, recall,
       2 * precision * recall / nullif(precision + recall, 0) AS f1
FROM m
