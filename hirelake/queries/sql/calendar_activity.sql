SELECT *,
       (SELECT count(*) FROM fact_placement WHERE sk_offer_date = sk_date) AS offers_made,
       (SELECT count(*) FROM fact_placement WHERE sk_join_date = sk_date AND is_accepted = 1) AS joins_due
FROM dim_date
