WITH spine AS (SELECT DISTINCT ban, snap_dt AS ref_dt FROM product_instances WHERE upper(trim(stat_cd)) = 'A'),
m AS (
  SELECT s.ban, s.ref_dt, v.*
  FROM spine s JOIN billing_accounts v
    ON v.ban = s.ban AND v.eff_start_ts <= CAST(s.ref_dt AS TIMESTAMP) AND CAST(s.ref_dt AS TIMESTAMP) <= v.eff_end_ts
  QUALIFY row_number() OVER (PARTITION BY s.ban, s.ref_dt ORDER BY v.eff_start_ts DESC, v.acct_ver_id DESC) = 1)
SELECT s.ban, s.ref_dt, m.acct_ver_id, m.cust_id,
       nullif(upper(trim(m.province)), '') AS province, nullif(upper(trim(m.cr_risk_txt)), '') AS cr_risk_txt,
       CASE WHEN nullif(upper(trim(m.ebill_ind)), '') = 'YES' THEN 'Y' ELSE nullif(upper(trim(m.ebill_ind)), '') END AS ebill_ind,
       nullif(upper(trim(m.lang_cd)), '') AS lang_cd, nullif(upper(trim(m.pay_mthd_cd)), '') AS pay_mthd_cd,
       CASE WHEN length(regexp_replace(upper(m.postal_cd), '[ -]', '', 'g')) >= 3
            THEN substr(regexp_replace(upper(m.postal_cd), '[ -]', '', 'g'), 1, 3) END AS postal_prefix
FROM spine s LEFT JOIN m ON m.ban = s.ban AND m.ref_dt = s.ref_dt
