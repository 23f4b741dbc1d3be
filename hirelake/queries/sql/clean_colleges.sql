SELECT DISTINCT ON (college_id) * EXCLUDE (file_name, row_number)
       REPLACE (coalesce(ownership, 'Unknown') AS ownership, coalesce(tier, 'Tier-3') AS tier,
                coalesce(category, 'General') AS category, coalesce(status, 'ACTIVE') AS status)
FROM stage_colleges
WHERE college_id IS NOT NULL
ORDER BY load_ts DESC, file_name DESC, row_number DESC
