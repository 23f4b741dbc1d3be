WITH edits AS (
    SELECT DISTINCT ON (company_id, updated_at) *, [industry, size_band, hiring_city, hiring_state, status] AS tracked
    FROM valid_companies
    WHERE updated_at IS NOT NULL
    ORDER BY load_ts DESC, file_name DESC, row_number DESC
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY updated_at)
              - row_number() OVER (PARTITION BY company_id, tracked ORDER BY updated_at) AS island
    FROM edits
)
SELECT company_id, industry, size_band, hiring_city, hiring_state, status, min(updated_at) AS valid_from,
       lead(min(updated_at), 1, TIMESTAMP '9999-12-31') OVER timeline AS valid_to,
       lead(min(updated_at)) OVER timeline IS NULL AS is_current, count(*) AS source_rows
FROM islands
GROUP BY company_id, industry, size_band, hiring_city, hiring_state, status, island
WINDOW timeline AS (PARTITION BY company_id ORDER BY min(updated_at))
