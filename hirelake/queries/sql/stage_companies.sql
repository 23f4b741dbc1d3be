WITH trimmed AS (
    SELECT trim(COLUMNS(* EXCLUDE (load_ts, file_name, row_number, batch_id)), ' '),
           load_ts, file_name, row_number, batch_id
    FROM raw_companies
)
SELECT * REPLACE (
       upper(hiring_state) AS hiring_state, upper(status) AS status,
       try_cast(regexp_extract(partner_since, '^\d{4}-\d\d-\d\d$') AS DATE) AS partner_since,
       try_strptime(regexp_extract(updated_at, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'), '%Y-%m-%d %H:%M:%S') AS updated_at)
FROM trimmed
