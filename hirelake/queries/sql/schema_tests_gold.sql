WITH counts AS (
    SELECT 'dim_student' AS model, 'not_null' AS test,
           count(*) - count(COLUMNS(['sk_student', 'student_id', 'hash_diff', 'eff_start_ts', 'eff_end_ts',
                                     'is_current']))
    FROM dim_student
    UNION ALL BY NAME
    SELECT 'dim_company' AS model, 'not_null' AS test,
           count(*) - count(COLUMNS(['sk_company', 'company_id', 'hash_diff', 'eff_start_ts', 'eff_end_ts',
                                     'is_current']))
    FROM dim_company
    UNION ALL BY NAME
    SELECT 'dim_college' AS model, 'not_null' AS test, count(*) - count(COLUMNS(['sk_college', 'college_id']))
    FROM dim_college
    UNION ALL BY NAME
    SELECT 'dim_date' AS model, 'not_null' AS test, count(*) - count(COLUMNS(['sk_date', 'date_value'])) FROM dim_date
    UNION ALL BY NAME
    SELECT 'fact_placement' AS model, 'not_null' AS test,
           count(*) - count(COLUMNS(['sk_fact_placement', 'offer_id', 'offer_line_id', 'sk_offer_date', 'sk_student',
                                     'sk_company', 'sk_college', 'ctc_lpa', 'is_joined', 'offer_status']))
    FROM fact_placement
    UNION ALL BY NAME
    SELECT 'executive_summary' AS model, 'not_null' AS test, count(*) - count(COLUMNS(['total_offers', 'avg_ctc']))
    FROM executive_summary
    UNION ALL BY NAME
    SELECT 'college_performance' AS model, 'not_null' AS test, count(*) - count(COLUMNS(['college_id', 'college_name']))
    FROM college_performance
    UNION ALL BY NAME
    SELECT 'company_insights' AS model, 'not_null' AS test, count(*) - count(COLUMNS(['company_id', 'company_name']))
    FROM company_insights
    UNION ALL BY NAME
    SELECT 'offer_explorer' AS model, 'not_null' AS test,
           count(*) - count(COLUMNS(['offer_id', 'student_id', 'ctc_lpa']))
    FROM offer_explorer
    UNION ALL BY NAME
    SELECT 'dim_student' AS model, 'unique' AS test, count(sk_student) AS sk_student
    FROM (SELECT sk_student FROM dim_student GROUP BY ALL HAVING count(*) > 1)
    UNION ALL BY NAME
    SELECT 'dim_company' AS model, 'unique' AS test, count(sk_company) AS sk_company
    FROM (SELECT sk_company FROM dim_company GROUP BY ALL HAVING count(*) > 1)
    UNION ALL BY NAME
    SELECT 'dim_college' AS model, 'unique' AS test, count(sk_college) AS sk_college
    FROM (SELECT sk_college FROM dim_college GROUP BY ALL HAVING count(*) > 1)
    UNION ALL BY NAME
    SELECT 'dim_college' AS model, 'unique' AS test, count(college_id) AS college_id
    FROM (SELECT college_id FROM dim_college GROUP BY ALL HAVING count(*) > 1)
    UNION ALL BY NAME
    SELECT 'dim_date' AS model, 'unique' AS test, count(sk_date) AS sk_date
    FROM (SELECT sk_date FROM dim_date GROUP BY ALL HAVING count(*) > 1)
    UNION ALL BY NAME
    SELECT 'dim_date' AS model, 'unique' AS test, count(date_value) AS date_value
    FROM (SELECT date_value FROM dim_date GROUP BY ALL HAVING count(*) > 1)
    UNION ALL BY NAME
    SELECT 'fact_placement' AS model, 'unique' AS test, count(sk_fact_placement) AS sk_fact_placement
    FROM (SELECT sk_fact_placement FROM fact_placement GROUP BY ALL HAVING count(*) > 1)
    UNION ALL BY NAME
    SELECT 'fact_placement' AS model, 'relationships' AS test,
           count(*) FILTER (sk_student NOT IN (SELECT sk_student FROM dim_student)) AS sk_student,
           count(*) FILTER (sk_company NOT IN (SELECT sk_company FROM dim_company)) AS sk_company,
           count(*) FILTER (sk_college NOT IN (SELECT sk_college FROM dim_college)) AS sk_college,
           count(*) FILTER (sk_offer_date NOT IN (SELECT sk_date FROM dim_date)) AS sk_offer_date
    FROM fact_placement
    UNION ALL BY NAME
    SELECT 'fact_placement' AS model, 'accepted_values' AS test,
           count(DISTINCT is_joined) FILTER (is_joined NOT IN (0, 1)) AS is_joined,
           count(DISTINCT offer_status)
               FILTER (offer_status NOT IN ('OFFERED', 'ACCEPTED', 'JOINED', 'REJECTED', 'WITHDRAWN')) AS offer_status
    FROM fact_placement
)
SELECT model, column_name, test, failures, if(failures = 0, 'PASS', 'FAIL') AS status
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (model, test)) INTO NAME column_name VALUE failures)
