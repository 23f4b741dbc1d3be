SELECT student_id, count(DISTINCT offer_id) AS accepted_offers, count(DISTINCT company_id) AS companies,
       count(DISTINCT offer_id) FILTER (is_joined = 1) AS joined_offers, max(ctc_lpa) AS best_ctc,
       first(offer_id ORDER BY ctc_lpa DESC, offer_id, offer_line_id) AS best_offer_id,
       first(company_id ORDER BY ctc_lpa DESC, offer_id, offer_line_id) AS best_company_id
FROM clean_offers
WHERE is_accepted = 1
GROUP BY student_id
HAVING accepted_offers > 1
