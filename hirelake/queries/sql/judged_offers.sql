SELECT *,
       CASE WHEN offer_id IS NULL OR offer_line_id IS NULL THEN 'missing_key'
            WHEN (ctc_lpa > 0) IS NOT TRUE THEN 'invalid_ctc'
            WHEN (offer_status IN ('OFFERED', 'ACCEPTED', 'JOINED', 'REJECTED', 'WITHDRAWN')) IS NOT TRUE
                THEN 'invalid_status'
            WHEN (student_id IN (SELECT student_id FROM clean_students)) IS NOT TRUE THEN 'unknown_student'
            WHEN (college_id IN (SELECT college_id FROM clean_colleges)) IS NOT TRUE THEN 'unknown_college'
            WHEN (company_id IN (SELECT company_id FROM clean_companies)) IS NOT TRUE THEN 'unknown_company'
       END AS fault
FROM stage_offers
