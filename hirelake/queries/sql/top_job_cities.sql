SELECT (row_number() OVER (ORDER BY offers DESC, job_city NULLS LAST))::INTEGER AS position, *
FROM (SELECT job_city, count(*) AS offers FROM offer_explorer GROUP BY ALL)
QUALIFY position <= 7
