SELECT college_id, grad_year, count(*) AS students, count(best) AS offered_students,
       count(*) FILTER (accepted > 0) AS accepted_students, count(*) FILTER (joined > 0) AS placed_students,
       (round(10000 * placed_students / students) / 100)::DECIMAL(18, 2) AS placed_pct,
       (round(sum(100 * best) / count(best)) / 100)::DECIMAL(18, 2) AS avg_best_ctc
FROM clean_students
LEFT JOIN (SELECT student_id, max(ctc_lpa) AS best, sum(is_accepted) AS accepted, sum(is_joined) AS joined
           FROM clean_offers GROUP BY ALL) USING (student_id)
GROUP BY college_id, grad_year
