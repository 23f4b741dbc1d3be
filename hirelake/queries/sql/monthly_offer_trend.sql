WITH months AS (
    SELECT industry, date_value AS month_start, count(offer_id) AS offers,
           count(*) FILTER (is_accepted = 1) AS accepted_offers, count(*) FILTER (is_joined = 1) AS joined_offers,
           (round(sum(100 * ctc_lpa) / count(ctc_lpa)) / 100)::DECIMAL(18, 2) AS avg_ctc
    FROM (SELECT DISTINCT industry FROM offer_explorer)
    JOIN (SELECT date_value, year AS offer_year, month AS offer_month FROM dim_date) ON day(date_value) = 1
    LEFT JOIN offer_explorer USING (industry, offer_year, offer_month)
    GROUP BY ALL
)
SELECT *,
       (sum(offers) OVER (PARTITION BY industry, year(month_start) ORDER BY month_start))::BIGINT
           AS year_to_date_offers,
       lag(offers) OVER (PARTITION BY industry, month(month_start) ORDER BY month_start) AS prior_year_offers
FROM months
