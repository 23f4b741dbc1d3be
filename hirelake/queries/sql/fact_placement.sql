SELECT md5(offer_id || '||' || offer_line_id) AS sk_fact_placement, offer_id, offer_line_id,
       strftime(offer_date, '%Y%m%d')::INTEGER AS sk_offer_date,
       strftime(expected_join_date, '%Y%m%d')::INTEGER AS sk_join_date,
       (SELECT sk_student FROM dim_student WHERE student_id = line.student_id
        ORDER BY (eff_start_ts::DATE <= offer_date AND offer_date < eff_end_ts::DATE) IS TRUE DESC, is_current DESC
        LIMIT 1) AS sk_student,
       (SELECT sk_company FROM dim_company WHERE company_id = line.company_id
        ORDER BY (eff_start_ts::DATE <= offer_date AND offer_date < eff_end_ts::DATE) IS TRUE DESC, is_current DESC
        LIMIT 1) AS sk_company,
       md5(college_id) AS sk_college, student_id, company_id, college_id,
       * EXCLUDE (offer_id, offer_line_id, student_id, company_id, college_id)
FROM clean_offers AS line
