WITH trimmed AS (
    SELECT trim(COLUMNS(* EXCLUDE (load_ts, file_name, row_number, batch_id)), ' '),
           load_ts, file_name, row_number, batch_id
    FROM raw_colleges
)
SELECT * REPLACE (
       upper(state) AS state, upper(status) AS status,
       try_cast(regexp_extract(established_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS established_date)
FROM trimmed
