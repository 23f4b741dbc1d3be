SELECT * REPLACE (coalesce(industry, 'Other') AS industry, coalesce(hq_country, 'India') AS hq_country,
                  coalesce(size_band, 'Medium') AS size_band, coalesce(status, 'ACTIVE') AS status)
FROM stage_companies
WHERE company_id IS NOT NULL
