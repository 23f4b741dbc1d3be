FROM (SELECT 'stage_students', 'staging', count(*) FROM stage_students
      UNION ALL SELECT 'stage_colleges', 'staging', count(*) FROM stage_colleges
      UNION ALL SELECT 'stage_companies', 'staging', count(*) FROM stage_companies
      UNION ALL SELECT 'stage_offers', 'staging', count(*) FROM stage_offers
      UNION ALL SELECT 'clean_students', 'silver', count(*) FROM clean_students
      UNION ALL SELECT 'clean_colleges', 'silver', count(*) FROM clean_colleges
      UNION ALL SELECT 'clean_companies', 'silver', count(*) FROM clean_companies
      UNION ALL SELECT 'clean_offers', 'silver', count(*) FROM clean_offers
      UNION ALL SELECT 'dim_student', 'gold', count(*) FROM dim_student
      UNION ALL SELECT 'dim_company', 'gold', count(*) FROM dim_company
      UNION ALL SELECT 'dim_college', 'gold', count(*) FROM dim_college
      UNION ALL SELECT 'dim_date', 'gold', count(*) FROM dim_date
      UNION ALL SELECT 'fact_placement', 'gold', count(*) FROM fact_placement
      UNION ALL SELECT 'executive_summary', 'semantic', count(*) FROM executive_summary
      UNION ALL SELECT 'college_performance', 'semantic', count(*) FROM college_performance
      UNION ALL SELECT 'company_insights', 'semantic', count(*) FROM company_insights
      UNION ALL SELECT 'offer_explorer', 'semantic', count(*) FROM offer_explorer
     ) AS counts(relation, layer, row_count)
