WITH s0 AS (
  SELECT ban, score FROM propensity_scores
  WHERE model_id = 'churn_12m_v3' AND score_dt = (SELECT max(score_dt) FROM propensity_scores WHERE model_id = 'churn_12m_v3')
  QUALIFY row_number() OVER (PARTITION BY ban ORDER BY run_ts DESC, score DESC NULLS LAST) = 1),
s AS (SELECT * FROM s0 WHERE score IS NOT NULL),
r AS (
  SELECT ban, score, ntile(10) OVER (ORDER BY score DESC, ban ASC) AS decile,
         row_number() OVER (ORDER BY score ASC, ban ASC) AS rn, count(*) OVER () AS n
  FROM s)
SELECT ban, score, CAST(decile AS INTEGER) AS decile,
       CAST(round_even(100 * (1 - avg(rn) OVER (PARTITION BY score) / n), 0) AS INTEGER) AS percentile
FROM r
