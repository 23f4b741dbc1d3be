SELECT college_id,
       (row_number() OVER (PARTITION BY college_id ORDER BY offers DESC, avg_ctc DESC, company_id))::INTEGER
           AS position,
       company_id, company_name, offers, avg_ctc,
       (round(10000 * offers / sum(offers) OVER (PARTITION BY college_id)) / 100)::DECIMAL(18, 2) AS share_pct
FROM (SELECT college_id, company_id, count(*) AS offers,
             (round(sum(100 * ctc_lpa) / count(ctc_lpa)) / 100)::DECIMAL(18, 2) AS avg_ctc
      FROM offer_explorer GROUP BY ALL)
JOIN (FROM dim_company WHERE is_current) USING (company_id)
QUALIFY position <= 7
