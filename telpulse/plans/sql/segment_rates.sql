WITH base AS (
  SELECT ban, sum(mthly_chrg_amt) AS charge FROM product_instances
  WHERE snap_dt = DATE '2024-04-01' AND upper(trim(stat_cd)) = 'A' GROUP BY 1),
v AS (
  SELECT b.ban, v.province, v.cr_risk_txt FROM base b JOIN billing_accounts v
    ON v.ban = b.ban AND v.eff_start_ts <= TIMESTAMP '2024-04-01 00:00:00' AND TIMESTAMP '2024-04-01 00:00:00' <= v.eff_end_ts
  QUALIFY row_number() OVER (PARTITION BY b.ban ORDER BY v.eff_start_ts DESC, v.acct_ver_id DESC) = 1),
ch AS (SELECT DISTINCT ban FROM deactivations WHERE vol = 1 AND deact_dt BETWEEN DATE '2024-04-01' AND DATE '2024-06-30'),
s AS (
  SELECT b.ban, b.charge, coalesce(nullif(upper(trim(v.province)), ''), 'UNKNOWN') AS province,
         coalesce(nullif(upper(trim(v.cr_risk_txt)), ''), 'UNKNOWN') AS risk, ch.ban IS NOT NULL AS churned
  FROM base b LEFT JOIN v ON v.ban = b.ban LEFT JOIN ch ON ch.ban = b.ban)
SELECT province, risk, count(*) AS customers, count(*) / sum(count(*)) OVER () AS share,
       count(*) FILTER (WHERE churned) AS churned, count(*) FILTER (WHERE churned) / count(*) AS churn_rate,
       avg(charge) AS mean_charge
FROM s GROUP BY 1, 2
