SELECT chart, label, value::DECIMAL(18, 2) AS value
FROM (SELECT 'offers_by_status', offer_status, offers FROM offers_by_status
      UNION ALL SELECT 'avg_ctc_by_level', offer_level, avg_ctc FROM avg_ctc_by_level
      UNION ALL SELECT 'top_recruiters', company_name, offers FROM top_recruiters
      UNION ALL SELECT 'offers_timeline', offer_date::VARCHAR, offers FROM offers_timeline
      UNION ALL SELECT 'placement_rate_by_college', college_name, rate_pct FROM placement_rate_by_college
      UNION ALL SELECT 'offers_by_tier', college_tier, offers FROM offers_by_tier
      UNION ALL SELECT 'avg_ctc_by_branch', branch, avg_ctc FROM avg_ctc_by_branch
      UNION ALL SELECT 'offers_by_grad_year', grad_year::VARCHAR, offers FROM offers_by_grad_year
      UNION ALL SELECT 'offers_by_industry', industry, offers FROM offers_by_industry
      UNION ALL SELECT 'top_job_cities', job_city, offers FROM top_job_cities) AS points(chart, label, value)
