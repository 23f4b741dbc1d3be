WITH trimmed AS (
    SELECT trim(COLUMNS(* EXCLUDE (offer_line_id, ctc_lpa, monthly_stipend, is_joined,
                                   load_ts, file_name, row_number, batch_id)), ' '),
           offer_line_id, ctc_lpa, monthly_stipend, is_joined, load_ts, file_name, row_number, batch_id
    FROM raw_offers
)
SELECT offer_id, offer_line_id,
       try_cast(regexp_extract(offer_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS offer_date,
       try_cast(regexp_extract(expected_join_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS expected_join_date,
       student_id, company_id, college_id, role_title, upper(offer_level) AS offer_level,
       try_cast(ctc_lpa::VARCHAR AS DECIMAL(6, 2)) AS ctc_lpa,
       try_cast(monthly_stipend::VARCHAR AS DECIMAL(10, 2)) AS monthly_stipend,
       job_city, upper(hiring_mode) AS hiring_mode, upper(offer_status) AS offer_status,
       try_cast(is_joined AS INTEGER) AS is_joined,
       try_strptime(regexp_extract(updated_at, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'), '%Y-%m-%d %H:%M:%S') AS updated_at,
       load_ts, file_name, row_number, batch_id
FROM trimmed
