SELECT strftime(day, '%Y%m%d')::INTEGER AS sk_date, day::DATE AS date_value,
       year(day)::INTEGER AS year, quarter(day)::INTEGER AS quarter, month(day)::INTEGER AS month,
       strftime(day, '%b') AS month_name, weekofyear(day)::INTEGER AS week_of_year,
       strftime(day, '%a') AS day_of_week, isodow(day) >= 6 AS is_weekend
FROM generate_series(DATE '2020-01-01', DATE '2029-12-31', INTERVAL 1 DAY) AS days(day)
