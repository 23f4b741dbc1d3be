SELECT company_id, count(*) AS total_offers, count(*) FILTER (offer_status = 'OFFERED') AS open_offers,
       count(*) FILTER (is_accepted = 1) AS accepted_offers, count(*) FILTER (is_joined = 1) AS joined_offers,
       (round(10000 * accepted_offers / total_offers) / 100)::DECIMAL(18, 2) AS acceptance_rate_pct,
       (round(sum(100 * ctc_lpa) / count(ctc_lpa)) / 100)::DECIMAL(18, 2) AS avg_ctc
FROM clean_offers
GROUP BY company_id
