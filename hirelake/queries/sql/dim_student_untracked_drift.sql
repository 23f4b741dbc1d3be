FROM (SELECT student_id, unnest(['first_name', 'last_name', 'gender', 'college_id', 'cgpa', 'country']) AS attribute,
             unnest([kept.first_name, kept.last_name, kept.gender, kept.college_id, kept.cgpa::VARCHAR, kept.country])
                 AS dimension_value,
             unnest([now.first_name, now.last_name, now.gender, now.college_id, now.cgpa::VARCHAR, now.country])
                 AS latest_value,
             eff_start_ts AS version_start
      FROM dim_student AS kept JOIN clean_students AS now USING (student_id)
      WHERE is_current)
WHERE dimension_value IS DISTINCT FROM latest_value
