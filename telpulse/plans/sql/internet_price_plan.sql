WITH p AS (
  SELECT ban, TRY_CAST(nullif(regexp_extract(trim(plan_nm), 'Internet\s([0-9]+)(\s?[A-Za-z0-9_]+)?$', 1), '') AS BIGINT) AS s FROM product_instances
  WHERE snap_dt = DATE '2024-05-01' AND upper(trim(stat_cd)) = 'A' AND upper(trim(prod_typ_cd)) = 'HSIA')
SELECT ban, 'Internet ' || max(s) AS price_plan, max(s) AS plan_speed FROM p WHERE s IS NOT NULL GROUP BY 1
