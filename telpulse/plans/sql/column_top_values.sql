WITH l AS (
  SELECT column_name, value FROM (
    SELECT acct_typ_cd, province, postal_cd, cr_risk_txt, ebill_ind, lang_cd, pay_mthd_cd FROM billing_accounts)
  UNPIVOT (value FOR column_name IN (acct_typ_cd, province, postal_cd, cr_risk_txt, ebill_ind, lang_cd, pay_mthd_cd))),
c AS (SELECT column_name, value, count(*) AS frequency FROM l GROUP BY 1, 2)
SELECT *, frequency / sum(frequency) OVER (PARTITION BY column_name) AS share,
  CAST(row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, value) AS INTEGER) AS value_rank
FROM c QUALIFY value_rank <= 20
