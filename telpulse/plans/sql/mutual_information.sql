WITH dv AS (SELECT DISTINCT ban, deact_dt FROM deactivations WHERE vol = 1 AND deact_dt BETWEEN DATE '2023-01-01' AND DATE '2024-05-31'),
pos AS (SELECT ban, date_trunc('month', deact_dt)::DATE AS ref_dt, min(deact_dt) AS label_dt FROM dv GROUP BY 1, 2),
months AS (SELECT DISTINCT ban, snap_dt AS ref_dt FROM product_instances
           WHERE upper(trim(stat_cd)) = 'A' AND snap_dt BETWEEN DATE '2023-01-01' AND DATE '2024-05-31'),
elig AS (SELECT m.* FROM months m WHERE NOT EXISTS (SELECT 1 FROM pos p WHERE p.ban = m.ban)),
neg AS (SELECT ban, arg_min(ref_dt, md5(concat_ws('|', ban, ref_dt, '42'))) AS ref_dt FROM elig GROUP BY ban),
sp AS (SELECT ban, ref_dt, 1 AS label, label_dt FROM pos UNION ALL SELECT ban, ref_dt, 0, CAST(NULL AS DATE) FROM neg),
cu AS (
  SELECT s.ban, s.ref_dt, b.cust_id FROM sp s JOIN billing_accounts b ON b.ban = s.ban
    AND b.eff_start_ts <= CAST(s.ref_dt AS TIMESTAMP) AND CAST(s.ref_dt AS TIMESTAMP) <= b.eff_end_ts
  QUALIFY row_number() OVER (PARTITION BY s.ban, s.ref_dt ORDER BY b.acct_ver_id) = 1),
tl AS (SELECT ref_dt, ntile(6) OVER (ORDER BY ref_dt DESC) AS t FROM (SELECT DISTINCT ref_dt FROM sp)),
spine AS (
  SELECT s.ban, s.ref_dt, cu.cust_id, CAST(s.label AS INTEGER) AS label, s.label_dt,
         CASE tl.t WHEN 1 THEN 'test' WHEN 2 THEN 'validation' ELSE 'train' END AS split_type
  FROM sp s LEFT JOIN cu ON cu.ban = s.ban AND cu.ref_dt = s.ref_dt JOIN tl ON tl.ref_dt = s.ref_dt),
tr AS (SELECT ban, ref_dt, label FROM spine WHERE split_type = 'train'),
v AS (
  SELECT t.ban, t.ref_dt, b.province, b.cr_risk_txt, b.ebill_ind, b.lang_cd, b.pay_mthd_cd FROM tr t JOIN billing_accounts b ON b.ban = t.ban
    AND b.eff_start_ts <= CAST(t.ref_dt AS TIMESTAMP) AND CAST(t.ref_dt AS TIMESTAMP) <= b.eff_end_ts
  QUALIFY row_number() OVER (PARTITION BY t.ban, t.ref_dt ORDER BY b.eff_start_ts DESC, b.acct_ver_id DESC) = 1),
rows AS (SELECT t.label, v.province, v.cr_risk_txt, v.ebill_ind, v.lang_cd, v.pay_mthd_cd
         FROM tr t LEFT JOIN v ON v.ban = t.ban AND v.ref_dt = t.ref_dt),
l AS (
  SELECT 'province' AS feature, coalesce(nullif(upper(trim(province)), ''), 'UNKNOWN') AS category, label FROM rows
  UNION ALL SELECT 'cr_risk_txt', coalesce(nullif(upper(trim(cr_risk_txt)), ''), 'UNKNOWN'), label FROM rows
  UNION ALL SELECT 'ebill_ind', coalesce(CASE WHEN nullif(upper(trim(ebill_ind)), '') = 'YES' THEN 'Y'
                                              ELSE nullif(upper(trim(ebill_ind)), '') END, 'UNKNOWN'), label FROM rows
  UNION ALL SELECT 'lang_cd', coalesce(nullif(upper(trim(lang_cd)), ''), 'UNKNOWN'), label FROM rows
  UNION ALL SELECT 'pay_mthd_cd', coalesce(nullif(upper(trim(pay_mthd_cd)), ''), 'UNKNOWN'), label FROM rows),
j AS (SELECT feature, category, label, count(*) AS nxy FROM l GROUP BY 1, 2, 3),
m AS (
  SELECT *, sum(nxy) OVER (PARTITION BY feature) AS n, sum(nxy) OVER (PARTITION BY feature, category) AS nx,
         sum(nxy) OVER (PARTITION BY feature, label) AS ny FROM j),
mi AS (SELECT feature, sum(nxy / n * log2(nxy * n / (nx * ny))) AS mi, count(DISTINCT category) AS n_categories
       FROM m GROUP BY feature)
SELECT feature, mi, n_categories, CAST(row_number() OVER (ORDER BY mi DESC, feature) AS INTEGER) AS rank FROM mi
