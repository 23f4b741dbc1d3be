WITH roles(viewer_role) AS (VALUES ('ROLE_ETL'), ('ACCOUNTADMIN'), ('ROLE_ANALYST')),
lines AS (
    SELECT viewer_role,
           (viewer_role, sk_college) IN (SELECT (viewer_role, surrogate_key) FROM row_policy_dimensions) AS college_ok,
           (viewer_role, sk_company) IN (SELECT (viewer_role, surrogate_key) FROM row_policy_dimensions) AS company_ok,
           sk_offer_date IN (SELECT sk_date FROM dim_date) AS dated,
           (line.college_id, program, branch, grad_year) AS college_group,
           (line.company_id, company_name, industry, size_band, hiring_city, hiring_state,
            role_title, offer_level, hiring_mode) AS company_group
    FROM fact_placement AS line JOIN dim_student USING (sk_student) JOIN dim_company USING (sk_company)
    JOIN roles ON true
)
SELECT viewer_role,
       unnest(['executive_summary', 'college_performance', 'company_insights', 'offer_explorer']) AS mart,
       unnest([1, count(DISTINCT college_group) FILTER (college_ok), count(DISTINCT company_group) FILTER (company_ok),
               count(*) FILTER (college_ok AND company_ok AND dated)]) AS mart_rows,
       unnest([count(college_ok), count(*) FILTER (college_ok), count(*) FILTER (company_ok),
               count(*) FILTER (college_ok AND company_ok AND dated)]) AS offers
FROM roles LEFT JOIN lines USING (viewer_role)
GROUP BY viewer_role
