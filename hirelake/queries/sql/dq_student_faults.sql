SELECT file_name, row_number, student_id,
       concat_ws(',', if(student_id IS NULL, 'student_id', NULL), if(college_id IS NULL, 'college_id', NULL),
                 if(grad_year IS NULL, 'grad_year', NULL), if(cgpa IS NULL, 'cgpa', NULL)) AS null_fields,
       (cgpa < 0 OR cgpa > 10 OR isnan(cgpa)) IS TRUE AS cgpa_out_of_range
FROM raw_students
WHERE null_fields <> '' OR cgpa_out_of_range
