WITH o AS (
  SELECT * FROM order_items WHERE prod_typ_cd = 'SHS' AND lower(trim(ord_act_typ_cd)) = 'add' AND ord_stat_cd = 'Processed'
    AND prod_instnc_id IS NOT NULL AND actvn_ts >= TIMESTAMP '2023-01-01'
  QUALIFY row_number() OVER (PARTITION BY prod_instnc_id ORDER BY ord_ts, ord_item_id) = 1),
p AS (
  SELECT DISTINCT ban, date_trunc('month', bill_dt) AS m FROM payments
  WHERE pymt_amt > 0 AND bill_dt BETWEEN DATE '2023-01-01' AND DATE '2024-06-30'),
a AS (SELECT o.*, date_trunc('month', actvn_ts) AS am FROM o)
SELECT prod_instnc_id, ban, CAST(ord_ts AS DATE) AS order_dt, CAST(actvn_ts AS DATE) AS activation_dt,
  CAST(ban NOT IN (SELECT ban FROM p) AS INTEGER) AS never_paid,
  CAST(EXISTS (SELECT 1 FROM p WHERE p.ban = a.ban AND p.m = a.am + INTERVAL 1 MONTH) AS INTEGER) AS paid_m1,
  CAST(EXISTS (SELECT 1 FROM p WHERE p.ban = a.ban AND p.m = a.am + INTERVAL 2 MONTH) AS INTEGER) AS paid_m2,
  CAST(EXISTS (SELECT 1 FROM p WHERE p.ban = a.ban AND p.m = a.am + INTERVAL 3 MONTH) AS INTEGER) AS paid_m3,
  CAST(EXISTS (SELECT 1 FROM p WHERE p.ban = a.ban AND p.m = a.am + INTERVAL 4 MONTH) AS INTEGER) AS paid_m4
FROM a
