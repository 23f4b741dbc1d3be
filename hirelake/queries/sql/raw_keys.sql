SELECT 'RAW_OFFERS' AS entity, offer_id AS key_value, offer_line_id, load_ts, file_name, row_number, batch_id
FROM raw_offers
UNION ALL SELECT 'RAW_STUDENTS', student_id, NULL, load_ts, file_name, row_number, batch_id FROM raw_students
UNION ALL SELECT 'RAW_COLLEGES', college_id, NULL, load_ts, file_name, row_number, batch_id FROM raw_colleges
UNION ALL SELECT 'RAW_COMPANIES', company_id, NULL, load_ts, file_name, row_number, batch_id FROM raw_companies
