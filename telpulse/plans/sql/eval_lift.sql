WITH s0 AS (
  SELECT ban, score FROM propensity_scores
  WHERE model_id = 'churn_12m_v3' AND score_dt = DATE '2024-04-01'
  QUALIFY row_number() OVER (PARTITION BY ban ORDER BY run_ts DESC, score DESC NULLS LAST) = 1),
lab AS (SELECT DISTINCT ban FROM deactivations WHERE vol = 1 AND deact_dt BETWEEN DATE '2024-04-01' AND DATE '2024-06-30'),
scored AS (
  SELECT s0.ban, s0.score, CASE WHEN lab.ban IS NOT NULL THEN 1 ELSE 0 END AS label
  FROM s0 LEFT JOIN lab ON lab.ban = s0.ban WHERE s0.score IS NOT NULL),
cuts AS (SELECT quantile_cont(score, [0.1,0.2,0.3,0.4,0.5,0.6,0.7,0.8,0.9]) AS c FROM scored),
b AS (
  SELECT s.*, 10 - (SELECT count(*) FROM (SELECT unnest(c) AS x FROM cuts) WHERE s.score > x) AS bin
  FROM scored s)
SELECT CAST(bin AS INTEGER) AS bin, count(*) AS n, avg(score) AS mean_score, avg(label) AS actual_rate,
       avg(label) / nullif((SELECT avg(label) FROM scored), 0) AS lift
FROM b GROUP BY 1
