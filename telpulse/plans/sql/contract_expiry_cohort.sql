SELECT ban, min(CAST(cntrct_end_ts AS DATE)) AS earliest_end, count(DISTINCT prod_instnc_id) AS n_expiring
FROM product_instances
WHERE snap_dt = DATE '2024-05-01' AND upper(trim(stat_cd)) = 'A' AND upper(trim(prod_typ_cd)) IN ('HSIA', 'TTV', 'WHSIA')
  AND CAST(cntrct_end_ts AS DATE) BETWEEN DATE '2024-06-01' AND DATE '2024-08-31'
GROUP BY 1
