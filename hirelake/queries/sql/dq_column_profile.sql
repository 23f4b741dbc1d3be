WITH counts AS (
    SELECT 'RAW_STUDENTS' AS entity, false AS staged, [count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM raw_students
    UNION ALL BY NAME
    SELECT 'RAW_STUDENTS' AS entity, true AS staged, [count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM stage_students
    UNION ALL BY NAME
    SELECT 'RAW_COLLEGES' AS entity, false AS staged, [count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM raw_colleges
    UNION ALL BY NAME
    SELECT 'RAW_COLLEGES' AS entity, true AS staged, [count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM stage_colleges
    UNION ALL BY NAME
    SELECT 'RAW_COMPANIES' AS entity, false AS staged, [count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM raw_companies
    UNION ALL BY NAME
    SELECT 'RAW_COMPANIES' AS entity, true AS staged, [count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM stage_companies
    UNION ALL BY NAME
    SELECT 'RAW_OFFERS' AS entity, false AS staged, [count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM raw_offers
    UNION ALL BY NAME
    SELECT 'RAW_OFFERS' AS entity, true AS staged, [count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM stage_offers
), per_column AS (
    SELECT *, max(counted[1]) OVER (PARTITION BY entity) AS row_count
    FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (entity, staged)) INTO NAME column_name VALUE counted)
)
SELECT entity, column_name, row_count,
       row_count - max(counted[1]) FILTER (NOT staged) AS raw_nulls,
       row_count - max(counted[1]) FILTER (staged) AS staged_nulls,
       staged_nulls - raw_nulls AS lost_values, max(counted[2]) FILTER (staged) AS staged_distinct
FROM per_column
WHERE column_name NOT IN ('load_ts', 'file_name', 'row_number', 'batch_id')
GROUP BY entity, column_name, row_count
