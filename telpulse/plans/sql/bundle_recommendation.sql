WITH s AS (
  SELECT ban, model_id, score FROM propensity_scores WHERE score_dt = (SELECT max(score_dt) FROM propensity_scores)
  QUALIFY row_number() OVER (PARTITION BY ban, model_id ORDER BY run_ts DESC, score DESC NULLS LAST) = 1),
p AS (
  SELECT ban, max(score) FILTER (model_id = 'hsia_prop_v2') AS h, max(score) FILTER (model_id = 'ttv_prop_v1') AS t,
    max(score) FILTER (model_id = 'shs_prop_v1') AS s FROM s GROUP BY 1),
r AS (
  SELECT ban, 1 AS o, 'hts' AS reco, greatest(h, t, s) AS score FROM p UNION ALL SELECT ban, 2, 'ht', greatest(h, t) FROM p
  UNION ALL SELECT ban, 3, 'hs', greatest(h, s) FROM p UNION ALL SELECT ban, 4, 'ts', greatest(t, s) FROM p
  UNION ALL SELECT ban, 5, 'hsic', h FROM p UNION ALL SELECT ban, 6, 'tv', t FROM p UNION ALL SELECT ban, 7, 'shs', s FROM p)
SELECT ban, reco, score, CAST(row_number() OVER (PARTITION BY ban ORDER BY score DESC, o) AS INTEGER) AS rank FROM r WHERE score > 0
