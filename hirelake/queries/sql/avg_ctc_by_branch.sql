SELECT branch, (round(sum(100 * ctc_lpa) / count(ctc_lpa)) / 100)::DECIMAL(18, 2) AS avg_ctc
FROM offer_explorer
GROUP BY ALL
