WITH lookups AS (
    SELECT 'student' AS dimension, sk_student AS version, offer_date, eff_start_ts, eff_end_ts, is_current
    FROM fact_placement JOIN dim_student USING (sk_student)
    UNION ALL
    SELECT 'company', sk_company, offer_date, eff_start_ts, eff_end_ts, is_current
    FROM fact_placement JOIN dim_company USING (sk_company)
)
SELECT dimension, date_trunc('month', offer_date)::DATE AS offer_month,
       CASE WHEN offer_date IS NULL THEN 'undated'
            WHEN eff_start_ts::DATE <= offer_date AND offer_date < eff_end_ts::DATE
                THEN if(is_current, 'as_of_current', 'as_of_past')
            ELSE 'fallback' END AS resolution,
       count(*) AS offer_lines, count(DISTINCT version) AS versions
FROM lookups
GROUP BY ALL
