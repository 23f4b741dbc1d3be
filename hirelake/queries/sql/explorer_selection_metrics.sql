SELECT selection_id, count(offer_id) AS filtered_offers, avg(ctc_lpa)::DOUBLE AS avg_ctc,
       count(*) FILTER (is_accepted = 1) AS accepted_count, count(*) FILTER (is_joined = 1) AS joined_count
FROM explorer_selections AS chosen
LEFT JOIN offer_explorer AS line
       ON (coalesce(list_count(chosen.college_name), 0) = 0 OR list_contains(chosen.college_name, line.college_name))
      AND (coalesce(list_count(chosen.college_tier), 0) = 0 OR list_contains(chosen.college_tier, line.college_tier))
      AND (coalesce(list_count(chosen.company_name), 0) = 0 OR list_contains(chosen.company_name, line.company_name))
      AND (coalesce(list_count(chosen.industry), 0) = 0 OR list_contains(chosen.industry, line.industry))
      AND (coalesce(list_count(chosen.program), 0) = 0 OR list_contains(chosen.program, line.program))
      AND (coalesce(list_count(chosen.branch), 0) = 0 OR list_contains(chosen.branch, line.branch))
      AND (coalesce(list_count(chosen.offer_status), 0) = 0 OR list_contains(chosen.offer_status, line.offer_status))
      AND (coalesce(list_count(chosen.job_city), 0) = 0 OR list_contains(chosen.job_city, line.job_city))
GROUP BY selection_id
