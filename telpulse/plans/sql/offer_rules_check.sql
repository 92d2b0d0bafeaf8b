WITH r AS (
  SELECT *,
    coalesce(try_strptime(trim(valid_start_ts), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(valid_start_ts), '%d-%b-%y')) AS s,
    coalesce(try_strptime(trim(valid_end_ts), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(valid_end_ts), '%d-%b-%y')) AS e
  FROM offer_rules WHERE part_dt = (SELECT max(part_dt) FROM offer_rules) AND if_active = 1)
SELECT rule_id, ncid, 'duplicate_ncid' AS check_name FROM r
WHERE lower(trim(ncid)) IN (SELECT lower(trim(ncid)) FROM r GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT rule_id, ncid, 'bad_validity' FROM r WHERE s IS NULL OR e IS NULL OR s > e
