WITH o AS (
  SELECT *, CAST(ord_ts AS DATE) AS od, CAST(actvn_ts AS DATE) AS ad FROM order_items
  WHERE prod_typ_cd = 'SHS' AND lower(trim(ord_act_typ_cd)) = 'add' AND ord_stat_cd = 'Processed'
    AND prod_instnc_id IS NOT NULL AND actvn_ts >= TIMESTAMP '2023-01-01'
  QUALIFY row_number() OVER (PARTITION BY prod_instnc_id ORDER BY ord_ts, ord_item_id) = 1),
x AS (SELECT * FROM deactivations WHERE deact_dt <= DATE '2024-06-30')
SELECT prod_instnc_id, ban, upper(trim(sls_chnl_cd)) AS sls_chnl_cd, od AS order_dt, ad AS activation_dt,
  CASE WHEN ad - od > 30 THEN 'Activated_30days+' ELSE 'Activated_within_30days' END AS day_gap,
  (SELECT min(deact_dt) FROM x WHERE x.prod_instnc_id = o.prod_instnc_id AND vol = 1) AS vol_churn_dt,
  (SELECT min(deact_dt) FROM x WHERE x.prod_instnc_id = o.prod_instnc_id AND invol = 1) AS invol_churn_dt,
  (SELECT count(DISTINCT CAST(start_ts AS DATE)) FROM security_records s WHERE s.ban = o.ban AND rec_knd_cd = 'ACTIVITY'
     AND login_cnt > 0 AND CAST(start_ts AS DATE) BETWEEN ad AND DATE '2024-06-30') AS login_days,
  CAST(DATE '2024-06-30' - ad AS INTEGER) AS potential_days
FROM o
