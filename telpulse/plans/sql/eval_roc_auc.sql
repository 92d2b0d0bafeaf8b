WITH s0 AS (
  SELECT ban, score FROM propensity_scores
  WHERE model_id = 'churn_12m_v3' AND score_dt = DATE '2024-04-01'
  QUALIFY row_number() OVER (PARTITION BY ban ORDER BY run_ts DESC, score DESC NULLS LAST) = 1),
lab AS (SELECT DISTINCT ban FROM deactivations WHERE vol = 1 AND deact_dt BETWEEN DATE '2024-04-01' AND DATE '2024-06-30'),
scored AS (
  SELECT s0.ban, s0.score, CASE WHEN lab.ban IS NOT NULL THEN 1 ELSE 0 END AS label
  FROM s0 LEFT JOIN lab ON lab.ban = s0.ban WHERE s0.score IS NOT NULL),
per AS (SELECT score, count(*) AS cnt, sum(label) AS pos FROM scored GROUP BY 1),
cum AS (
  SELECT *, sum(cnt - pos) OVER (ORDER BY score ASC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS neg_below,
            sum(pos) OVER (ORDER BY score DESC) AS tp_at, sum(cnt) OVER (ORDER BY score DESC) AS all_at
  FROM per),
t AS (SELECT count(*) AS n, sum(label) AS positives FROM scored)
SELECT t.n, CAST(t.positives AS BIGINT) AS positives,
  CASE WHEN t.positives > 0 AND t.n > t.positives THEN
    (SELECT sum(pos * (coalesce(neg_below, 0) + 0.5 * (cnt - pos))) FROM cum) / (t.positives * (t.n - t.positives)) END AS roc_auc,
  CASE WHEN t.positives > 0 AND t.n > t.positives THEN
    (SELECT sum((pos / t.positives) * tp_at / all_at) FROM cum) END AS pr_auc
FROM t
