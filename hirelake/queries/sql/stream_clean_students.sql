SELECT * FROM clean_students
