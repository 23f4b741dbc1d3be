SELECT college.college_id, college_name, tier AS college_tier, category AS college_category,
       ownership AS college_ownership, college.city AS college_city, college.state AS college_state,
       program, branch, grad_year, count(*) AS total_offers, count(DISTINCT line.student_id) AS student_count,
       count(*) FILTER (is_accepted = 1) AS accepted_offers, count(*) FILTER (is_joined = 1) AS joined_offers,
       (round(10000 * joined_offers / student_count) / 100)::DECIMAL(18, 2) AS placement_rate_pct,
       (round(sum(100 * ctc_lpa) / count(ctc_lpa)) / 100)::DECIMAL(18, 2) AS avg_ctc,
       (round(median((100 * ctc_lpa)::BIGINT)) / 100)::DECIMAL(18, 2) AS median_ctc,
       min(ctc_lpa) AS min_ctc, max(ctc_lpa) AS max_ctc
FROM fact_placement AS line JOIN dim_college AS college USING (sk_college) JOIN dim_student USING (sk_student)
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9, 10
