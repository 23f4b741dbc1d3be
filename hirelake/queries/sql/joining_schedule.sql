SELECT company_id, year AS join_year, month AS join_month, count(*) AS expected_joins,
       count(*) FILTER (is_joined = 1) AS already_joined, count(*) FILTER (is_weekend) AS weekend_starts,
       (round(sum(100 * lead_days) / count(lead_days)) / 100)::DECIMAL(18, 2) AS avg_lead_days
FROM (SELECT *, if(offer_date <= expected_join_date, expected_join_date - offer_date, NULL) AS lead_days
      FROM fact_placement WHERE is_accepted = 1)
JOIN dim_date ON sk_date = sk_join_date
GROUP BY ALL
