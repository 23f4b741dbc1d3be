SELECT 'ROLE_ETL' AS viewer_role, * FROM raw_students
UNION ALL
SELECT 'ROLE_INGEST', * REPLACE ('***MASKED***' AS first_name, '***MASKED***' AS last_name, '****-**-**' AS dob)
FROM raw_students
