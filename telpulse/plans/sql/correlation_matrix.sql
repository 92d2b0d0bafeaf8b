WITH b AS ({{billing_stats_features}}),
c AS ({{call_lookback_features}}),
w AS ({{web_trailing_counts}}),
r AS (
  SELECT b.bill_mean, c.n_sessions::DOUBLE AS n_sessions, c.talk_sum, w.hits_30::DOUBLE AS hits_30, w.hits_90::DOUBLE AS hits_90
  FROM b JOIN c ON c.ban = b.ban AND c.ref_dt = b.ref_dt JOIN w ON w.ban = b.ban AND w.ref_dt = b.ref_dt
  WHERE b.ref_dt = DATE '2024-05-01'),
l AS (
  SELECT 'bill_mean' AS fa, 'hits_30' AS fb, bill_mean AS x, hits_30 AS y FROM r
  UNION ALL SELECT 'bill_mean', 'hits_90', bill_mean, hits_90 FROM r
  UNION ALL SELECT 'bill_mean', 'n_sessions', bill_mean, n_sessions FROM r
  UNION ALL SELECT 'bill_mean', 'talk_sum', bill_mean, talk_sum FROM r
  UNION ALL SELECT 'hits_30', 'hits_90', hits_30, hits_90 FROM r
  UNION ALL SELECT 'hits_30', 'n_sessions', hits_30, n_sessions FROM r
  UNION ALL SELECT 'hits_30', 'talk_sum', hits_30, talk_sum FROM r
  UNION ALL SELECT 'hits_90', 'n_sessions', hits_90, n_sessions FROM r
  UNION ALL SELECT 'hits_90', 'talk_sum', hits_90, talk_sum FROM r
  UNION ALL SELECT 'n_sessions', 'talk_sum', n_sessions, talk_sum FROM r),
g AS (
  SELECT fa, fb, corr(x, y) AS r, count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS n,
         stddev_pop(x) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS sx,
         stddev_pop(y) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS sy
  FROM l GROUP BY 1, 2)
SELECT fa AS feature_a, fb AS feature_b, CASE WHEN n >= 2 AND sx > 0 AND sy > 0 THEN r END AS corr, n FROM g
