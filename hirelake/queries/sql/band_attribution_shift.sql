SELECT recorded.cgpa_band AS band_at_offer, today.cgpa_band AS band_now, count(*) AS offers,
       count(DISTINCT line.student_id) AS students, count(*) FILTER (is_joined = 1) AS joined_offers,
       (round(sum(100 * ctc_lpa) / count(ctc_lpa)) / 100)::DECIMAL(18, 2) AS avg_ctc
FROM fact_placement AS line
JOIN dim_student AS recorded USING (sk_student)
JOIN dim_student AS today ON today.student_id = line.student_id AND today.is_current
GROUP BY ALL
