WITH waiting AS (
    SELECT offer_id, offer_line_id, count(DISTINCT (file_name, row_number)) AS waiting_rows,
           bool_or((student_id IN (SELECT student_id FROM clean_students)) IS NOT TRUE) AS no_student,
           bool_or((college_id IN (SELECT college_id FROM clean_colleges)) IS NOT TRUE) AS no_college,
           bool_or((company_id IN (SELECT company_id FROM clean_companies)) IS NOT TRUE) AS no_company
    FROM judged_offers
    WHERE fault LIKE 'unknown%'
    GROUP BY ALL
)
SELECT offer_id, offer_line_id, offer_status IS NOT NULL AS released,
       student_id, college_id, company_id, offer_status, ctc_lpa, updated_at, coalesce(waiting_rows, 0) AS waiting_rows,
       no_student IS TRUE AS missing_student, no_college IS TRUE AS missing_college,
       no_company IS TRUE AS missing_company
FROM clean_offers FULL JOIN waiting USING (offer_id, offer_line_id)
