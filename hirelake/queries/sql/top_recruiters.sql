SELECT (row_number() OVER (ORDER BY offers DESC, avg_ctc DESC, company_name NULLS LAST))::INTEGER AS position, *
FROM (SELECT company_name, count(*) AS offers,
             (round(sum(100 * ctc_lpa) / count(ctc_lpa)) / 100)::DECIMAL(18, 2) AS avg_ctc
      FROM offer_explorer GROUP BY ALL)
QUALIFY position <= 7
