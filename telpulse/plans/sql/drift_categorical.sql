WITH l AS (
  SELECT 'prod_typ_cd' AS feature, upper(trim(prod_typ_cd)) AS category, snap_dt FROM product_instances
  UNION ALL SELECT 'stat_cd', upper(trim(stat_cd)), snap_dt FROM product_instances),
s AS (
  SELECT feature, category,
    count(*) FILTER (WHERE snap_dt = DATE '2024-04-01') AS nb, count(*) FILTER (WHERE snap_dt = DATE '2024-05-01') AS nc
  FROM l WHERE snap_dt IN (DATE '2024-04-01', DATE '2024-05-01') GROUP BY 1, 2),
d AS (
  SELECT feature, category,
    abs(nc / sum(nc) OVER (PARTITION BY feature) - nb / sum(nb) OVER (PARTITION BY feature)) AS diff FROM s),
top AS (
  SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY feature ORDER BY diff DESC, category ASC NULLS LAST) = 1)
SELECT feature, diff AS value, category AS top_category, 0.05 AS threshold, diff > 0.05 AS alert FROM top
