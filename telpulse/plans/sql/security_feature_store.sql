WITH r AS (SELECT DISTINCT ON (rec_id) *, lower(trim(incident_grp_txt)) AS g, CAST(start_ts AS DATE) AS day FROM security_records),
a AS (SELECT DISTINCT ban FROM product_instances
      WHERE snap_dt = DATE '2024-05-01' AND upper(trim(stat_cd)) = 'A' AND upper(trim(prod_typ_cd)) = 'SHS'),
chk AS (
  SELECT ban, practice_no, passed FROM r WHERE rec_knd_cd = 'CHECK' AND practice_no BETWEEN 1 AND 6 AND start_ts < DATE '2024-06-01'
  QUALIFY row_number() OVER (PARTITION BY ban, practice_no ORDER BY start_ts DESC, rec_id DESC) = 1),
act AS (SELECT * FROM r WHERE rec_knd_cd = 'ACTIVITY' AND day BETWEEN DATE '2024-05-01' AND DATE '2024-05-31'),
f AS (
  SELECT ban,
    CAST((SELECT count(*) FROM chk WHERE chk.ban = a.ban AND passed = 1) AS INTEGER) AS practices,
    coalesce(100.0 * (SELECT count(DISTINCT day) FROM act WHERE act.ban = a.ban AND login_cnt > 0)
      / nullif((SELECT count(DISTINCT day) FROM act WHERE login_cnt > 0), 0), 0) AS login_consistency,
    coalesce(100.0 * (SELECT count(DISTINCT day) FROM act WHERE act.ban = a.ban AND arm_cnt > 0)
      / nullif((SELECT count(DISTINCT day) FROM act WHERE arm_cnt > 0), 0), 0) AS arming_consistency,
    (SELECT count(*) FROM r WHERE r.ban = a.ban AND rec_knd_cd = 'DEVICE' AND start_ts < DATE '2024-06-01'
       AND (end_ts IS NULL OR end_ts >= DATE '2024-06-01')) AS devices,
    (SELECT count(*) FROM r WHERE r.ban = a.ban AND rec_knd_cd = 'RULE' AND enabled = 1 AND start_ts < DATE '2024-06-01'
       AND (end_ts IS NULL OR end_ts >= DATE '2024-06-01')) AS rules
  FROM a),
i AS (SELECT ban, g FROM r WHERE rec_knd_cd = 'INCIDENT' AND closed_ind = 'Y' AND day BETWEEN DATE '2024-02-01' AND DATE '2024-04-30')
SELECT f.*,
  (SELECT count(*) FROM i WHERE i.ban = f.ban AND g = 'central station condition') AS central_station_condition,
  (SELECT count(*) FROM i WHERE i.ban = f.ban AND g = 'critical system issue') AS critical_system_issue,
  (SELECT count(*) FROM i WHERE i.ban = f.ban AND g = 'engagement issue') AS engagement_issue,
  (SELECT count(*) FROM i WHERE i.ban = f.ban AND g = 'system condition') AS system_condition,
  CASE WHEN practices >= 5 AND login_consistency >= 50 AND arming_consistency >= 50 THEN 'Heavy_User'
    WHEN login_consistency >= 50 AND arming_consistency < 50 THEN 'Home_automation_Savvy'
    WHEN arming_consistency >= 50 AND login_consistency < 50 THEN 'Old_Fashion'
    WHEN login_consistency = 0 AND arming_consistency = 0 THEN 'Disengaged' ELSE 'Moderate_Users' END AS segment
FROM f
