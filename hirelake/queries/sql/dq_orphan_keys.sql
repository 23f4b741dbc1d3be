WITH held(parent, id) AS (
    SELECT 'student', student_id FROM raw_students
    UNION SELECT 'college', college_id FROM raw_colleges
    UNION SELECT 'company', company_id FROM raw_companies
), referred AS (
    SELECT unnest(['student', 'college', 'company']) AS parent,
           unnest([student_id, college_id, company_id]) AS key_value, load_ts
    FROM raw_offers
)
SELECT parent, key_value, count(*) AS orphan_rows, min(load_ts) AS first_load_ts,
       EXISTS (FROM held WHERE parent = referred.parent AND trim(id, ' ') = trim(key_value, ' ')) AS found_when_trimmed
FROM referred
WHERE NOT EXISTS (FROM held WHERE parent = referred.parent AND id = key_value)
GROUP BY parent, key_value
