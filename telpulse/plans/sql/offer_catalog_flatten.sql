WITH r AS (
  SELECT rule_id, ncid, try_cast(catalog_json AS JSON) AS j FROM offer_rules
  WHERE part_dt = (SELECT max(part_dt) FROM offer_rules)),
c AS (SELECT rule_id, ncid, j, unnest(CAST(json_extract(j, '$.channels') AS JSON[])) AS ch FROM r
      WHERE json_type(json_extract(j, '$.channels')) = 'ARRAY')
SELECT rule_id, ncid, upper(json_extract_string(ch, '$.name')) AS channel,
       TRY_CAST(json_extract(ch, '$.available') AS BOOLEAN) AS available,
       json_extract_string(j, '$.price.discount_id') AS discount_id,
       TRY_CAST(json_extract(j, '$.price.amount') AS DOUBLE) AS amount
FROM c
