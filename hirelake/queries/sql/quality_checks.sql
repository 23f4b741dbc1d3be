FROM (VALUES (1, 'RAW_STUDENTS', 'Duplicate STUDENT_ID'),
             (2, 'RAW_COLLEGES', 'Duplicate COLLEGE_ID'),
             (3, 'RAW_COMPANIES', 'Duplicate COMPANY_ID'),
             (4, 'RAW_OFFERS', 'Duplicate offer'),
             (5, 'RAW_STUDENTS', 'Null critical fields'),
             (6, 'RAW_STUDENTS', 'Invalid CGPA'),
             (7, 'RAW_OFFERS', 'Invalid CTC'),
             (8, 'RAW_OFFERS', 'Invalid offer status'),
             (9, 'RAW_OFFERS', 'Orphan student'),
             (10, 'RAW_OFFERS', 'Orphan college'),
             (11, 'RAW_OFFERS', 'Orphan company'),
             (12, 'RAW_OFFERS', 'Join date before offer date'),
             (13, 'FACT_PLACEMENT', 'Broken foreign key'),
             (14, 'DIM_STUDENT_AND_COMPANY', 'Invalid SCD2 active record')) AS checks(check_no, entity, reject_reason)
