SELECT college_name, sum(joined_offers)::BIGINT AS joined, sum(student_count)::BIGINT AS students,
       (round_even(1000 * joined / greatest(students, 1), 0) / 10)::DECIMAL(18, 1) AS rate_pct
FROM college_performance
WHERE college_name IS NOT NULL
GROUP BY college_name
