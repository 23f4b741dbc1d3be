WITH fact AS (SELECT count(*) AS lines FROM fact_placement)
SELECT check_name, observed::BIGINT AS observed, expected, observed = expected AS passed
FROM (SELECT 'student_open_versions', count(*), (SELECT count(*) FROM clean_students)
      FROM dim_student WHERE is_current AND eff_end_ts = '9999-12-31'
      UNION ALL SELECT 'company_open_versions', count(*), (SELECT count(*) FROM clean_companies)
      FROM dim_company WHERE is_current AND eff_end_ts = '9999-12-31'
      UNION ALL SELECT 'college_rows', count(*), (SELECT count(*) FROM clean_colleges) FROM dim_college
      UNION ALL SELECT 'calendar_days', count(*), 3653 FROM dim_date
      UNION ALL SELECT 'fact_rows', (FROM fact), count(*) FROM clean_offers
      UNION ALL SELECT 'star_integrity', count(*), 0 FROM dq_star_integrity
      UNION ALL SELECT 'fact_grain', count(DISTINCT sk_fact_placement), (FROM fact) FROM fact_placement
      UNION ALL SELECT 'summary_total', total_offers, (FROM fact) FROM executive_summary
      UNION ALL SELECT 'college_mart_total', coalesce(sum(total_offers), 0), (FROM fact) FROM college_performance
      UNION ALL SELECT 'company_mart_total', coalesce(sum(total_offers), 0), (FROM fact) FROM company_insights
      UNION ALL SELECT 'explorer_rows', count(*), (FROM fact) FROM offer_explorer
     ) AS checks(check_name, observed, expected)
