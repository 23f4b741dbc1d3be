-- Without source_row, in which the spelling of numbers and times is the engine's own.
SELECT check_no, entity, reject_reason, first_value, file_name, row_number
FROM (SELECT list_position(['RAW_STUDENTS', 'RAW_COLLEGES', 'RAW_COMPANIES', 'RAW_OFFERS'], entity),
             key_value, NULL, NULL
      FROM dq_duplicate_keys
      UNION ALL SELECT 5, student_id, file_name, row_number FROM dq_student_faults WHERE null_fields <> ''
      UNION ALL SELECT 6, student_id, file_name, row_number FROM dq_student_faults WHERE cgpa_out_of_range
      UNION ALL SELECT 7, offer_id, file_name, row_number FROM checked_offers WHERE invalid_ctc
      UNION ALL SELECT 8, offer_id, file_name, row_number FROM checked_offers WHERE invalid_status
      UNION ALL SELECT 9, offer_id, file_name, row_number FROM checked_offers WHERE orphan_student
      UNION ALL SELECT 10, offer_id, file_name, row_number FROM checked_offers WHERE orphan_college
      UNION ALL SELECT 11, offer_id, file_name, row_number FROM checked_offers WHERE orphan_company
      UNION ALL SELECT 12, offer_id, file_name, row_number FROM checked_offers WHERE invalid_date_order
      UNION ALL SELECT 13, sk_fact_placement, NULL, NULL FROM dq_star_integrity
      UNION ALL SELECT 14, sk_student, NULL, NULL FROM dim_student WHERE is_current AND eff_end_ts < '9999-12-31'
      UNION ALL SELECT 14, sk_company, NULL, NULL FROM dim_company WHERE is_current AND eff_end_ts < '9999-12-31'
     ) AS found(check_no, first_value, file_name, row_number)
JOIN quality_checks USING (check_no)
