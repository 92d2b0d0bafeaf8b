WITH spine AS (SELECT DISTINCT ban, snap_dt AS ref_dt FROM product_instances WHERE upper(trim(stat_cd)) = 'A'),
b AS (
  SELECT * FROM bill_documents
  QUALIFY row_number() OVER (PARTITION BY ban, bill_dt ORDER BY bill_doc_id DESC) = 1),
m AS (
  SELECT b.ban, CAST(date_trunc('month', b.bill_dt) AS DATE) AS month,
         nullif(upper(trim(c.srvc_resrc_typ_cd)), '') AS product, CAST(sum(c.net_chrg_amt) AS DOUBLE) AS amt
  FROM bill_charges c JOIN b ON b.bill_doc_id = c.bill_doc_id GROUP BY 1, 2, 3),
j AS (
  SELECT s.ban, s.ref_dt, m.product, m.amt FROM spine s JOIN m ON m.ban = s.ban
    AND m.month < s.ref_dt AND m.month >= CAST(s.ref_dt - INTERVAL 12 MONTH AS DATE))
SELECT s.ban, s.ref_dt,
  avg(j.amt) FILTER (WHERE j.product = 'HSIA') AS rev_hsia, avg(j.amt) FILTER (WHERE j.product = 'TTV') AS rev_ttv,
  avg(j.amt) FILTER (WHERE j.product = 'SHS') AS rev_shs, avg(j.amt) FILTER (WHERE j.product = 'SING') AS rev_sing,
  avg(j.amt) FILTER (WHERE j.product = 'MOB') AS rev_mob, avg(j.amt) FILTER (WHERE j.product = 'WHSIA') AS rev_whsia
FROM spine s LEFT JOIN j ON j.ban = s.ban AND j.ref_dt = s.ref_dt GROUP BY 1, 2
