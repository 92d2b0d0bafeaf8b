WITH arms AS ({{campaign_control_group}}),
types AS (
  SELECT ban, count(DISTINCT nullif(upper(trim(prod_typ_cd)), '')) AS n
  FROM product_instances WHERE upper(trim(stat_cd)) = 'A' AND snap_dt = DATE '2024-05-01' GROUP BY ban)
SELECT a.arm, count(*) AS n_accounts, avg(coalesce(t.n, 0)) AS mean_products
FROM arms a LEFT JOIN types t ON t.ban = a.ban GROUP BY a.arm
