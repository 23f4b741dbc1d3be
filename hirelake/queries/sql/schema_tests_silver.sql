WITH counts AS (
    SELECT 'stage_students' AS model, 'not_null' AS test, count(*) - count(COLUMNS(['student_id', 'cgpa']))
    FROM stage_students
    UNION ALL BY NAME
    SELECT 'stage_colleges' AS model, 'not_null' AS test, count(*) - count(COLUMNS(['college_id'])) FROM stage_colleges
    UNION ALL BY NAME
    SELECT 'stage_companies' AS model, 'not_null' AS test, count(*) - count(COLUMNS(['company_id']))
    FROM stage_companies
    UNION ALL BY NAME
    SELECT 'stage_offers' AS model, 'not_null' AS test,
           count(*) - count(COLUMNS(['offer_id', 'offer_line_id', 'student_id', 'college_id', 'company_id',
                                     'ctc_lpa', 'offer_status']))
    FROM stage_offers
    UNION ALL BY NAME
    SELECT 'stage_offers' AS model, 'accepted_values' AS test, count(DISTINCT offer_status) AS offer_status
    FROM stage_offers WHERE offer_status NOT IN ('OFFERED', 'ACCEPTED', 'JOINED', 'REJECTED', 'WITHDRAWN')
    UNION ALL BY NAME
    SELECT 'clean_students' AS model, 'not_null' AS test, count(*) - count(COLUMNS(['student_id', 'cgpa_band']))
    FROM clean_students
    UNION ALL BY NAME
    SELECT 'clean_colleges' AS model, 'not_null' AS test, count(*) - count(COLUMNS(['college_id'])) FROM clean_colleges
    UNION ALL BY NAME
    SELECT 'clean_companies' AS model, 'not_null' AS test, count(*) - count(COLUMNS(['company_id']))
    FROM clean_companies
    UNION ALL BY NAME
    SELECT 'clean_offers' AS model, 'not_null' AS test,
           count(*) - count(COLUMNS(['offer_id', 'student_id', 'college_id', 'company_id', 'is_joined']))
    FROM clean_offers
    UNION ALL BY NAME
    SELECT 'clean_students' AS model, 'unique' AS test, count(student_id) AS student_id
    FROM (SELECT student_id FROM clean_students GROUP BY ALL HAVING count(*) > 1)
    UNION ALL BY NAME
    SELECT 'clean_colleges' AS model, 'unique' AS test, count(college_id) AS college_id
    FROM (SELECT college_id FROM clean_colleges GROUP BY ALL HAVING count(*) > 1)
    UNION ALL BY NAME
    SELECT 'clean_companies' AS model, 'unique' AS test, count(company_id) AS company_id
    FROM (SELECT company_id FROM clean_companies GROUP BY ALL HAVING count(*) > 1)
    UNION ALL BY NAME
    SELECT 'clean_offers' AS model, 'relationships' AS test,
           count(*) FILTER (student_id NOT IN (SELECT student_id FROM clean_students)) AS student_id,
           count(*) FILTER (college_id NOT IN (SELECT college_id FROM clean_colleges)) AS college_id,
           count(*) FILTER (company_id NOT IN (SELECT company_id FROM clean_companies)) AS company_id
    FROM clean_offers
    UNION ALL BY NAME
    SELECT 'clean_offers' AS model, 'accepted_values' AS test, count(DISTINCT is_joined) AS is_joined
    FROM clean_offers WHERE is_joined NOT IN (0, 1)
)
SELECT model, column_name, test, failures, if(failures = 0, 'PASS', 'FAIL') AS status
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (model, test)) INTO NAME column_name VALUE failures)
