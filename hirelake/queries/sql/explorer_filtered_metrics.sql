SELECT count(*) AS filtered_offers, avg(ctc_lpa)::DOUBLE AS avg_ctc,
       count(*) FILTER (is_accepted = 1) AS accepted_count, count(*) FILTER (is_joined = 1) AS joined_count
FROM selected_offers
