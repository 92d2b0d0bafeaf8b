WITH l AS (SELECT DISTINCT cust_id, ban FROM billing_accounts WHERE cust_id IS NOT NULL)
SELECT a.ban AS ban_a, b.ban AS ban_b, min(a.cust_id) AS shared_cust_id
FROM l a JOIN l b ON a.cust_id = b.cust_id AND a.ban < b.ban
GROUP BY 1, 2
