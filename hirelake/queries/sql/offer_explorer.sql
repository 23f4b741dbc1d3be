SELECT offer_id, offer_line_id, offer_date, expected_join_date,
       year AS offer_year, quarter AS offer_quarter, month AS offer_month, month_name AS offer_month_name,
       line.student_id, gender AS student_gender, program, branch, grad_year, cgpa, cgpa_band,
       student.city AS student_city, student.state AS student_state, segment AS student_segment,
       line.college_id, college_name, tier AS college_tier, category AS college_category,
       ownership AS college_ownership, college.city AS college_city, college.state AS college_state,
       line.company_id, company_name, industry, size_band, hiring_city AS company_hiring_city,
       role_title, offer_level, ctc_lpa, monthly_stipend, job_city, hiring_mode, offer_status, is_joined, is_accepted
FROM fact_placement AS line
JOIN dim_student AS student USING (sk_student)
JOIN dim_college AS college USING (sk_college)
JOIN dim_company USING (sk_company)
JOIN dim_date ON sk_date = sk_offer_date
