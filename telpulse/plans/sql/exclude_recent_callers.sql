WITH aud AS (
  SELECT DISTINCT ban FROM product_instances WHERE snap_dt = DATE '2024-05-01' AND upper(trim(stat_cd)) = 'A'),
ex AS (
  SELECT ban FROM call_sessions
  WHERE part_dt BETWEEN DATE '2024-05-01' AND DATE '2024-05-30'
    AND (lower(trim(call_rsn_txt)) LIKE '%cancel%' OR lower(trim(call_rsn_txt)) LIKE '%move%'))
SELECT ban FROM aud WHERE NOT EXISTS (SELECT 1 FROM ex WHERE ex.ban = aud.ban)
