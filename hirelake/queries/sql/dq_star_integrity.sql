FROM (SELECT sk_fact_placement, offer_id, offer_line_id, sk_offer_date,
             (sk_student IN (SELECT sk_student FROM dim_student)) IS NOT TRUE AS missing_student,
             (sk_company IN (SELECT sk_company FROM dim_company)) IS NOT TRUE AS missing_company,
             (sk_college IN (SELECT sk_college FROM dim_college)) IS NOT TRUE AS missing_college,
             (sk_offer_date IN (SELECT sk_date FROM dim_date)) IS NOT TRUE AS missing_date
      FROM fact_placement)
WHERE missing_student OR missing_company OR missing_college OR missing_date
