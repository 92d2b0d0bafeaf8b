WITH s AS (
  SELECT ban, score_dt, score FROM propensity_scores WHERE model_id = 'churn_12m_v3'
  QUALIFY row_number() OVER (PARTITION BY ban, score_dt ORDER BY run_ts DESC, score DESC NULLS LAST) = 1),
t AS (
  SELECT ban, score_dt, ntile(10) OVER (PARTITION BY score_dt ORDER BY score DESC, ban) AS decile
  FROM s WHERE score IS NOT NULL),
dates AS (SELECT score_dt, lead(score_dt) OVER (ORDER BY score_dt) AS nxt FROM (SELECT DISTINCT score_dt FROM t))
SELECT a.score_dt AS from_dt, d.nxt AS to_dt, a.decile AS from_decile, b.decile AS to_decile, count(*) AS n_accounts
FROM t a JOIN dates d ON d.score_dt = a.score_dt AND d.nxt IS NOT NULL
JOIN t b ON b.ban = a.ban AND b.score_dt = d.nxt
GROUP BY 1, 2, 3, 4
