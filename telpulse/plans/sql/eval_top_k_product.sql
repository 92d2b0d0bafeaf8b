WITH s0 AS (
  SELECT ban, model_id, score FROM propensity_scores
  WHERE model_id IN ('hsia_prop_v2', 'ttv_prop_v1', 'shs_prop_v1') AND score_dt = DATE '2024-04-01'
  QUALIFY row_number() OVER (PARTITION BY ban, model_id ORDER BY run_ts DESC, score DESC NULLS LAST) = 1),
s AS (
  SELECT ban, CASE model_id WHEN 'hsia_prop_v2' THEN 'HSIA' WHEN 'ttv_prop_v1' THEN 'TTV' ELSE 'SHS' END AS product, score
  FROM s0 WHERE score IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY ban ORDER BY score DESC, product ASC) AS rk FROM s),
truth AS (
  SELECT DISTINCT ban, upper(trim(prod_typ_cd)) AS product FROM product_instances
  WHERE CAST(actvn_ts AS DATE) BETWEEN DATE '2024-04-01' AND DATE '2024-06-30'
    AND upper(trim(prod_typ_cd)) IN ('HSIA', 'TTV', 'SHS')
    AND ban IN (SELECT ban FROM s)),
j AS (SELECT t.product, CASE WHEN r.rk <= 2 THEN 1 ELSE 0 END AS hit FROM truth t LEFT JOIN r ON r.ban = t.ban AND r.product = t.product),
per AS (SELECT product, count(*) AS n_truth, sum(hit) AS hits FROM j GROUP BY 1)
SELECT product, n_truth, CAST(hits AS BIGINT) AS hits, hits / n_truth AS capture FROM per
UNION ALL
SELECT 'ALL', sum(n_truth), CAST(sum(hits) AS BIGINT), sum(hits) / sum(n_truth) FROM per
