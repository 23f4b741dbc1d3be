SELECT day::DATE AS as_of_date, program, cgpa_band,
       count(*) AS students, count(*) FILTER (NOT is_current) AS since_changed
FROM generate_series(DATE '2024-10-01', DATE '2026-07-01', INTERVAL 3 MONTH) AS days(day)
JOIN dim_student ON eff_start_ts <= day AND day < eff_end_ts
GROUP BY ALL
