WITH counts AS (SELECT snap_dt, count(*) AS n FROM product_instances GROUP BY 1),
recent AS (SELECT * FROM counts ORDER BY snap_dt DESC LIMIT 6),
snap AS (SELECT max(snap_dt) AS s FROM recent WHERE n >= 0.8 * (SELECT avg(n) FROM recent)),
r AS (
  SELECT p.*, upper(trim(stat_cd)) AS st, upper(trim(prod_typ_cd)) AS ty,
    CASE WHEN CAST(cntrct_end_ts AS DATE) IN (DATE '9999-12-31', DATE '1900-01-01') THEN NULL ELSE CAST(cntrct_end_ts AS DATE) END AS e
  FROM product_instances p WHERE snap_dt = (SELECT s FROM snap) AND upper(trim(stat_cd)) IN ('A', 'P')),
per AS (
  SELECT ban, snap_dt,
    max(CASE WHEN st = 'A' AND ty = 'HSIA' THEN 1 ELSE 0 END) AS has_hsia, max(CASE WHEN st = 'A' AND ty = 'TTV' THEN 1 ELSE 0 END) AS has_ttv,
    max(CASE WHEN st = 'A' AND ty = 'SHS' THEN 1 ELSE 0 END) AS has_shs, max(CASE WHEN st = 'A' AND ty = 'SING' THEN 1 ELSE 0 END) AS has_sing,
    max(CASE WHEN st = 'A' AND ty = 'MOB' THEN 1 ELSE 0 END) AS has_mob, max(CASE WHEN st = 'A' AND ty = 'WHSIA' THEN 1 ELSE 0 END) AS has_whsia,
    max(CASE WHEN st = 'P' THEN 1 ELSE 0 END) AS pending_order,
    max(CASE WHEN st = 'A' AND ty IN ('HSIA', 'WHSIA') THEN speed_mbps END) AS speed_mbps,
    max(CASE WHEN st = 'A' AND ty IN ('HSIA', 'WHSIA') THEN max_speed_mbps END) AS max_speed_mbps,
    date_diff('day', min(CAST(actvn_ts AS DATE)), snap_dt) AS tenure_days,
    min(CASE WHEN st = 'A' THEN date_diff('day', snap_dt, e) END) AS days_to_contract_end
  FROM r GROUP BY 1, 2),
v AS (
  SELECT p.ban, b.cust_id, upper(trim(b.province)) AS province, upper(trim(b.cr_risk_txt)) AS cr_risk_txt,
         upper(trim(b.ebill_ind)) AS ebill_ind, upper(trim(b.lang_cd)) AS lang_cd
  FROM per p JOIN billing_accounts b ON b.ban = p.ban
    AND b.eff_start_ts <= CAST(p.snap_dt AS TIMESTAMP) AND CAST(p.snap_dt AS TIMESTAMP) <= b.eff_end_ts
  QUALIFY row_number() OVER (PARTITION BY p.ban ORDER BY b.acct_ver_id) = 1),
base AS (
  SELECT p.ban, p.snap_dt, v.cust_id, CAST(has_hsia AS INTEGER) AS has_hsia, CAST(has_ttv AS INTEGER) AS has_ttv,
    CAST(has_shs AS INTEGER) AS has_shs, CAST(has_sing AS INTEGER) AS has_sing, CAST(has_mob AS INTEGER) AS has_mob,
    CAST(has_whsia AS INTEGER) AS has_whsia, CAST(pending_order AS INTEGER) AS pending_order,
    CAST(speed_mbps AS INTEGER) AS speed_mbps, CAST(max_speed_mbps AS INTEGER) AS max_speed_mbps,
    CAST(tenure_days AS INTEGER) AS tenure_days, CAST(days_to_contract_end AS INTEGER) AS days_to_contract_end,
    v.province, v.cr_risk_txt, v.ebill_ind, v.lang_cd,
    CASE WHEN pending_order = 1 THEN 'PENDING_ORDER'
         WHEN has_mob = 1 AND has_hsia + has_ttv + has_shs + has_sing + has_whsia = 0 THEN 'MOBILE_ONLY'
         ELSE 'EXISTING' END AS promo_seg
  FROM per p LEFT JOIN v ON v.ban = p.ban)
SELECT * FROM base
