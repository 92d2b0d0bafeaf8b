WITH v AS (SELECT DISTINCT ban, cust_id, upper(replace(replace(postal_cd, ' ', ''), '-', '')) AS p FROM billing_accounts),
u AS (SELECT DISTINCT ban FROM product_instances WHERE upper(trim(prod_typ_cd)) = 'SHS'),
w AS (SELECT * FROM v WHERE ban IN (SELECT ban FROM u)),
f AS (
  SELECT ban, CAST(ban IN (SELECT ban FROM u) AS INTEGER) AS by_account,
    max(CASE WHEN cust_id IN (SELECT cust_id FROM w WHERE cust_id IS NOT NULL) THEN 1 ELSE 0 END) AS by_customer,
    max(CASE WHEN length(p) >= 6 AND p IN (SELECT p FROM w WHERE p IS NOT NULL) THEN 1 ELSE 0 END) AS by_address
  FROM v GROUP BY 1)
SELECT *, greatest(by_account, by_customer, by_address) AS alarm_universe FROM f
