WITH s AS (
  SELECT ban, score FROM propensity_scores
  WHERE model_id = 'churn_12m_v3' AND score_dt = DATE '2024-06-01'
  QUALIFY row_number() OVER (PARTITION BY ban ORDER BY run_ts DESC) = 1),
s2 AS (SELECT * FROM s WHERE score IS NOT NULL),
top AS (SELECT ban FROM s2 ORDER BY score DESC, ban ASC LIMIT 1000),
c AS (SELECT DISTINCT camp_cd, ban FROM campaign_contacts)
SELECT c.camp_cd, count(*) AS contacted, count(top.ban) AS in_top,
       count(top.ban) / count(*) AS share, avg(s2.score) AS mean_score
FROM c LEFT JOIN top ON top.ban = c.ban LEFT JOIN s2 ON s2.ban = c.ban
GROUP BY 1
