WITH h AS (
  SELECT DISTINCT ban, upper(trim(prod_typ_cd)) AS product FROM product_instances
  WHERE snap_dt = DATE '2024-05-01' AND upper(trim(stat_cd)) = 'A'),
pop AS (SELECT product, rank() OVER (ORDER BY count(*) DESC) AS rk FROM h GROUP BY 1),
holders AS (SELECT DISTINCT ban FROM h),
cand AS (
  SELECT k.ban, p.product, p.rk FROM holders k CROSS JOIN pop p
  WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.ban = k.ban AND h.product = p.product)),
rec AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ban ORDER BY rk, product) AS position FROM cand)
  WHERE position <= 3),
truth AS (
  SELECT DISTINCT ban, upper(trim(prod_typ_cd)) AS product FROM product_instances t
  WHERE CAST(actvn_ts AS DATE) BETWEEN DATE '2024-05-02' AND DATE '2024-06-30'
    AND NOT EXISTS (SELECT 1 FROM h WHERE h.ban = t.ban AND h.product = upper(trim(t.prod_typ_cd)))),
ev AS (SELECT DISTINCT ban FROM truth),
hits AS (SELECT r.ban, r.position FROM rec r JOIN truth t ON t.ban = r.ban AND t.product = r.product),
pos AS (SELECT * FROM (VALUES (1), (2), (3)) v(position))
SELECT CAST(p.position AS INTEGER) AS position, (SELECT count(*) FROM ev) AS n_accounts,
  (SELECT count(DISTINCT ban) FROM hits WHERE hits.position = p.position) AS hits_at_p,
  (SELECT count(DISTINCT ban) FROM hits WHERE hits.position <= p.position) / nullif((SELECT count(*) FROM ev), 0) AS cum_hit_rate
FROM pos p
