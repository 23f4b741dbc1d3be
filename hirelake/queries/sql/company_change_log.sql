WITH cells AS (
    SELECT company_id, eff_start_ts AS changed_at,
           unnest(['industry', 'size_band', 'hiring_city', 'hiring_state', 'status']) AS attribute,
           unnest([industry, size_band, hiring_city, hiring_state, status]) AS new_value
    FROM dim_company
)
SELECT company_id, changed_at, attribute, lag(new_value) OVER timeline AS old_value, new_value
FROM cells
WINDOW timeline AS (PARTITION BY company_id, attribute ORDER BY changed_at)
QUALIFY row_number() OVER timeline > 1 AND old_value IS DISTINCT FROM new_value
