SELECT facet, value, (row_number() OVER (PARTITION BY facet ORDER BY value))::INTEGER AS position
FROM (SELECT DISTINCT facet, value
      FROM offer_explorer UNPIVOT (value FOR facet IN (college_name, college_tier, company_name, industry,
                                                       program, branch, offer_status, job_city)))
