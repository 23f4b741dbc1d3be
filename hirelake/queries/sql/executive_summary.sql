SELECT count(*) AS total_offers, count(DISTINCT student_id) AS total_candidates,
       count(*) FILTER (is_accepted = 1) AS accepted_offers, count(*) FILTER (is_joined = 1) AS joined_offers,
       (round(10000 * accepted_offers / nullif(total_offers, 0)) / 100)::DECIMAL(18, 2) AS acceptance_rate_pct,
       (round(10000 * joined_offers / nullif(total_candidates, 0)) / 100)::DECIMAL(18, 2) AS placement_rate_pct,
       (round(10000 * joined_offers / nullif(accepted_offers, 0)) / 100)::DECIMAL(18, 2) AS join_conversion_rate_pct,
       (round(sum(100 * ctc_lpa) / count(ctc_lpa)) / 100)::DECIMAL(18, 2) AS avg_ctc,
       (round(median((100 * ctc_lpa)::BIGINT)) / 100)::DECIMAL(18, 2) AS median_ctc,
       min(ctc_lpa) AS min_ctc, max(ctc_lpa) AS max_ctc,
       (round(sum(100 * monthly_stipend) / count(monthly_stipend)) / 100)::DECIMAL(18, 2) AS avg_monthly_stipend,
       count(DISTINCT company_id) AS total_companies, count(DISTINCT college_id) AS total_colleges
FROM fact_placement
