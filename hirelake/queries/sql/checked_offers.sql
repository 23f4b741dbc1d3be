WITH dated AS (
    SELECT *, trim(offer_date, ' ') AS offered, trim(expected_join_date, ' ') AS joins,
           try_cast(regexp_extract(offered, '^\d{4}-\d\d-\d\d$') AS DATE)
           - try_cast(regexp_extract(joins, '^\d{4}-\d\d-\d\d$') AS DATE) AS days_early
    FROM raw_offers
)
SELECT file_name, row_number, batch_id, offer_id, offer_line_id, days_early,
       ctc_lpa IS NULL OR ctc_lpa <= 0 AS invalid_ctc,
       (upper(trim(offer_status, ' ')) IN ('OFFERED', 'ACCEPTED', 'JOINED', 'REJECTED', 'WITHDRAWN')) IS FALSE
           AS invalid_status,
       (student_id IN (SELECT student_id FROM raw_students)) IS NOT TRUE AS orphan_student,
       (college_id IN (SELECT college_id FROM raw_colleges)) IS NOT TRUE AS orphan_college,
       (company_id IN (SELECT company_id FROM raw_companies)) IS NOT TRUE AS orphan_company,
       (days_early > 0) IS TRUE AS invalid_date_order
FROM dated
