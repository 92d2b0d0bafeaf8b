WITH h AS (
  SELECT DISTINCT ban, upper(trim(prod_typ_cd)) AS product FROM product_instances
  WHERE snap_dt = DATE '2024-05-01' AND upper(trim(stat_cd)) = 'A'),
p AS (SELECT product, count(*) AS n_accounts FROM h GROUP BY 1)
SELECT product, n_accounts, CAST(rank() OVER (ORDER BY n_accounts DESC) AS INTEGER) AS rank FROM p
