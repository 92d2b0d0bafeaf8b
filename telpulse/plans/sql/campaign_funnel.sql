WITH c AS (SELECT DISTINCT * FROM campaign_contacts WHERE channel_cd = 'EMAIL')
SELECT camp_cd, upper(trim(creative_cd)) AS creative,
       count(DISTINCT ban) AS recipients,
       count(DISTINCT CASE WHEN coalesce(opened, 0) = 1 THEN ban END) AS opens,
       count(DISTINCT CASE WHEN coalesce(clicked, 0) = 1 THEN ban END) AS clicks,
       count(DISTINCT CASE WHEN coalesce(soft_bounce, 0) = 1 THEN ban END) AS soft_bounces,
       count(DISTINCT CASE WHEN coalesce(hard_bounce, 0) = 1 THEN ban END) AS hard_bounces,
       count(DISTINCT CASE WHEN coalesce(unsubscribed, 0) = 1 THEN ban END) AS unsubscribes,
       count(DISTINCT CASE WHEN coalesce(converted, 0) = 1 THEN ban END) AS conversions,
       count(DISTINCT CASE WHEN coalesce(opened, 0) = 1 THEN ban END) / count(DISTINCT ban) AS open_rate,
       count(DISTINCT CASE WHEN coalesce(clicked, 0) = 1 THEN ban END) / count(DISTINCT ban) AS click_rate
FROM c GROUP BY 1, 2
