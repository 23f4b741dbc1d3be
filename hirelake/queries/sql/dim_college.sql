SELECT md5(college_id) AS sk_college, * EXCLUDE (load_ts, batch_id) FROM clean_colleges
