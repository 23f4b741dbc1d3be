SELECT company.company_id, company_name, industry, size_band, hiring_city AS company_hiring_city,
       hiring_state AS company_hiring_state, role_title, offer_level, hiring_mode, count(*) AS total_offers,
       count(*) FILTER (is_accepted = 1) AS accepted_offers, count(*) FILTER (is_joined = 1) AS joined_offers,
       (round(10000 * accepted_offers / total_offers) / 100)::DECIMAL(18, 2) AS acceptance_rate_pct,
       (round(10000 * joined_offers / nullif(accepted_offers, 0)) / 100)::DECIMAL(18, 2) AS join_conversion_rate_pct,
       (round(sum(100 * ctc_lpa) / count(ctc_lpa)) / 100)::DECIMAL(18, 2) AS avg_ctc,
       (round(median((100 * ctc_lpa)::BIGINT)) / 100)::DECIMAL(18, 2) AS median_ctc,
       (round(sum(100 * monthly_stipend) / count(monthly_stipend)) / 100)::DECIMAL(18, 2) AS avg_monthly_stipend
FROM fact_placement JOIN dim_company AS company USING (sk_company)
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9
