SELECT grad_year, count(*) AS offers FROM offer_explorer GROUP BY ALL
