SELECT DISTINCT ON (student_id) * EXCLUDE (file_name, row_number)
FROM valid_students
ORDER BY updated_at DESC NULLS FIRST, load_ts DESC, file_name DESC, row_number DESC
