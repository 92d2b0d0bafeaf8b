WITH s0 AS (
  SELECT ban, score FROM propensity_scores
  WHERE model_id = 'churn_12m_v3' AND score_dt = DATE '2024-04-01'
  QUALIFY row_number() OVER (PARTITION BY ban ORDER BY run_ts DESC, score DESC NULLS LAST) = 1),
lab AS (SELECT DISTINCT ban FROM deactivations WHERE vol = 1 AND deact_dt BETWEEN DATE '2024-04-01' AND DATE '2024-06-30'),
scored AS (
  SELECT s0.ban, s0.score, CASE WHEN lab.ban IS NOT NULL THEN 1 ELSE 0 END AS label
  FROM s0 LEFT JOIN lab ON lab.ban = s0.ban WHERE s0.score IS NOT NULL),
r AS (SELECT *, row_number() OVER (ORDER BY score DESC, ban) AS rn FROM scored),
tot AS (SELECT count(*) AS n, sum(label) AS p FROM scored),
steps AS (SELECT CAST(s AS INTEGER) AS s FROM range(1, 21) t(s)),
agg AS (
  SELECT st.s, tot.n, tot.p, count(r.rn) AS n_top, coalesce(sum(r.label), 0) AS positives
  FROM steps st CROSS JOIN tot LEFT JOIN r ON r.rn <= ceil(tot.n * st.s / 20.0)
  GROUP BY st.s, tot.n, tot.p)
SELECT s * 5 AS pct, n_top, positives,
       CASE WHEN n_top > 0 THEN positives / n_top END AS cum_rate,
       CASE WHEN n_top > 0 AND p > 0 THEN (positives / n_top) / (p / n) END AS cum_lift
FROM agg
