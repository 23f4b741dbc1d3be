SELECT industry, sum(total_offers)::BIGINT AS offers FROM company_insights GROUP BY ALL
