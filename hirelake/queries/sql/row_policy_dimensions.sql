FROM (VALUES ('ROLE_ETL'), ('ACCOUNTADMIN'), ('ROLE_ANALYST')) AS roles(viewer_role)
JOIN (SELECT 'college', sk_college, college_id, college_name, status FROM dim_college
      UNION ALL SELECT 'company', sk_company, company_id, company_name, status FROM dim_company
     ) AS members(dimension, surrogate_key, natural_key, name, status)
  ON status = 'ACTIVE' OR viewer_role = 'ROLE_ETL' OR (viewer_role = 'ACCOUNTADMIN' AND dimension = 'company')
