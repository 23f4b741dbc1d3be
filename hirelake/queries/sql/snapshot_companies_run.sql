WITH seen AS (
    SELECT * EXCLUDE (load_ts, file_name, row_number, batch_id),
           if(load_ts < TIMESTAMP '2025-10-01', TIMESTAMP '2025-10-01', TIMESTAMP '2026-07-01') AS valid_from,
           to_json((industry, size_band, hiring_city, hiring_state, status)) AS tracked
    FROM valid_companies
    QUALIFY row_number() OVER (PARTITION BY company_id, valid_from
                               ORDER BY updated_at DESC NULLS FIRST, load_ts DESC, file_name DESC, row_number DESC) = 1
), opening AS (
    FROM seen QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY company_id ORDER BY valid_from)
)
SELECT * EXCLUDE (tracked), lead(valid_from) OVER (PARTITION BY company_id ORDER BY valid_from) AS valid_to
FROM opening
