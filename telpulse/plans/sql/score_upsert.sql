SELECT ban, score_dt, model_id, score, run_ts FROM propensity_scores
QUALIFY row_number() OVER (PARTITION BY ban, score_dt, model_id ORDER BY run_ts DESC, score DESC NULLS LAST) = 1
