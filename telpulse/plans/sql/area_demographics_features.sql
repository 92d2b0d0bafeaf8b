WITH v AS (
  SELECT ban, upper(replace(replace(postal_cd, ' ', ''), '-', '')) AS p FROM billing_accounts
  WHERE TIMESTAMP '2024-06-30 00:00:00' BETWEEN eff_start_ts AND eff_end_ts
  QUALIFY row_number() OVER (PARTITION BY ban ORDER BY eff_start_ts DESC, acct_ver_id DESC) = 1),
a AS (SELECT ban, CASE WHEN length(p) >= 3 THEN left(p, 3) END AS area_cd FROM v)
SELECT ban, area_cd, avg(med_age) AS med_age, avg(avg_hh_size) AS avg_hh_size, avg(avg_income) AS avg_income,
  avg(CASE WHEN c.code_id IS NOT NULL THEN CASE WHEN social_grp_nm ILIKE '%urban%' THEN 1 ELSE 0 END END) AS urban,
  avg(CASE WHEN c.code_id IS NOT NULL THEN CASE WHEN social_grp_nm ILIKE '%rural%' THEN 1 ELSE 0 END END) AS rural,
  avg(CASE WHEN c.code_id IS NOT NULL THEN CASE WHEN lifestage_nm ILIKE '%families%' THEN 1 ELSE 0 END END) AS family
FROM a LEFT JOIN code_lists c ON c.code_typ_cd = 'AREA' AND upper(trim(c.code)) = a.area_cd GROUP BY 1, 2
