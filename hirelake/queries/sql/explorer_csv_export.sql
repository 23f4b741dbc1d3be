SELECT offer_id, offer_line_id, offer_date, student_id, program, branch, cgpa_band, college_name, college_tier,
       company_name, industry, role_title, offer_level, ctc_lpa, job_city, offer_status
FROM selected_offers
