WITH s0 AS (
  SELECT ban, model_id, score FROM propensity_scores
  WHERE model_id IN ('hsia_prop_v2', 'ttv_prop_v1', 'shs_prop_v1')
    AND score_dt = (SELECT max(score_dt) FROM propensity_scores WHERE model_id IN ('hsia_prop_v2', 'ttv_prop_v1', 'shs_prop_v1'))
  QUALIFY row_number() OVER (PARTITION BY ban, model_id ORDER BY run_ts DESC, score DESC NULLS LAST) = 1),
s AS (SELECT *, ntile(10) OVER (PARTITION BY model_id ORDER BY score DESC, ban ASC) AS decile FROM s0 WHERE score IS NOT NULL),
w AS (
  SELECT CASE category WHEN 'Internet' THEN 'hsia_prop_v2' WHEN 'TV' THEN 'ttv_prop_v1' ELSE 'shs_prop_v1' END AS model_id,
         avg(prod_weight) AS w
  FROM offer_rules WHERE part_dt = (SELECT max(part_dt) FROM offer_rules) AND if_active = 1
    AND category IN ('Internet', 'TV', 'Home Security') GROUP BY category),
x AS (
  SELECT s.ban, s.model_id, s.score, CAST(s.decile AS INTEGER) AS decile,
    s.score * w.w * CASE s.decile WHEN 1 THEN 1.3 WHEN 2 THEN 1.2 WHEN 3 THEN 1.1 WHEN 8 THEN 1 / 1.1
                                WHEN 9 THEN 1 / 1.2 WHEN 10 THEN 1 / 1.3 ELSE 1.0 END AS weighted_score
  FROM s LEFT JOIN w ON w.model_id = s.model_id)
SELECT *, CAST(row_number() OVER (PARTITION BY ban ORDER BY weighted_score DESC NULLS LAST, model_id ASC) AS INTEGER) AS product_rank
FROM x
