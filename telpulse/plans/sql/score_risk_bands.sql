WITH s0 AS (
  SELECT ban, score FROM propensity_scores
  WHERE model_id = 'churn_12m_v3' AND score_dt = (SELECT max(score_dt) FROM propensity_scores WHERE model_id = 'churn_12m_v3')
  QUALIFY row_number() OVER (PARTITION BY ban ORDER BY run_ts DESC, score DESC NULLS LAST) = 1),
s AS (SELECT * FROM s0 WHERE score IS NOT NULL),
v AS (SELECT ban, score, ntile(20) OVER (ORDER BY score DESC, ban ASC) AS ventile FROM s),
counts AS (SELECT snap_dt, count(*) AS n FROM product_instances GROUP BY 1),
recent AS (SELECT * FROM counts ORDER BY snap_dt DESC LIMIT 6),
snap AS (SELECT max(snap_dt) AS snap_dt FROM recent WHERE n >= 0.8 * (SELECT avg(n) FROM recent)),
h AS (
  SELECT DISTINCT p.ban, upper(trim(p.prod_typ_cd)) AS product FROM product_instances p
  WHERE p.snap_dt = (SELECT snap_dt FROM snap) AND upper(trim(p.stat_cd)) = 'A')
SELECT h.product, count(*) AS n_high_risk, avg(v.score) AS mean_score
FROM v JOIN h ON h.ban = v.ban WHERE v.ventile <= 2 GROUP BY 1
