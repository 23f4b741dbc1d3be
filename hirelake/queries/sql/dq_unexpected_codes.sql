SELECT column_name, value, count(*) AS row_count, min(load_ts) AS first_load_ts, max(load_ts) AS last_load_ts
FROM (SELECT offer_status, offer_level, hiring_mode, is_joined::VARCHAR AS is_joined, load_ts FROM stage_offers)
     UNPIVOT (value FOR column_name IN (offer_status, offer_level, hiring_mode, is_joined))
WHERE NOT list_contains(CASE column_name
                            WHEN 'offer_status' THEN ['OFFERED', 'ACCEPTED', 'JOINED', 'REJECTED', 'WITHDRAWN']
                            WHEN 'offer_level' THEN ['FTE', 'INTERN']
                            WHEN 'hiring_mode' THEN ['ON_CAMPUS', 'OFF_CAMPUS', 'REFERRAL']
                            ELSE ['0', '1'] END, value)
GROUP BY ALL
