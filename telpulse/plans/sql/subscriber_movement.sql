WITH d AS (
  SELECT snap_dt, row_number() OVER (ORDER BY snap_dt) AS k FROM (SELECT DISTINCT snap_dt FROM product_instances)
  WHERE snap_dt <= (SELECT snap_dt FROM ({{latest_complete_snapshot}}))),
i AS (SELECT ban, upper(trim(prod_typ_cd)) AS product, k FROM product_instances JOIN d USING (snap_dt) WHERE upper(trim(stat_cd)) IN ('A', 'S')),
h AS (SELECT DISTINCT * FROM i UNION SELECT DISTINCT ban, 'ALL', k FROM i),
g AS (SELECT DISTINCT d.snap_dt, d.k, h.product FROM d JOIN h ON h.k <= d.k WHERE d.k > 1),
s AS (
  SELECT g.snap_dt, g.product, h.ban, bool_or(h.k = g.k) AS cur, bool_or(h.k = g.k - 1) AS prev, bool_or(h.k < g.k) AS ever
  FROM g JOIN h ON h.product = g.product AND h.k <= g.k GROUP BY ALL)
SELECT snap_dt, product, count(*) FILTER (prev) AS opening, count(*) FILTER (cur AND NOT ever) AS gained,
  count(*) FILTER (cur AND ever AND NOT prev) AS returned, count(*) FILTER (prev AND NOT cur) AS lost, count(*) FILTER (cur) AS closing
FROM s GROUP BY 1, 2
