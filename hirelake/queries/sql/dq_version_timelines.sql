WITH versions AS (
    SELECT *, lead(eff_start_ts) OVER (timeline ORDER BY eff_start_ts, eff_end_ts) AS next_start,
           count(*) OVER timeline AS siblings, count(*) FILTER (is_current) OVER timeline AS current_siblings
    FROM (SELECT 'student', student_id, eff_start_ts, eff_end_ts, is_current FROM dim_student
          UNION ALL SELECT 'company', company_id, eff_start_ts, eff_end_ts, is_current FROM dim_company
         ) AS both_dimensions(dimension, natural_key, eff_start_ts, eff_end_ts, is_current)
    WINDOW timeline AS (PARTITION BY dimension, natural_key)
)
SELECT dimension, count(DISTINCT natural_key) AS natural_keys, count(natural_key) AS versions,
       coalesce(max(siblings), 0) AS most_versions,
       count(DISTINCT natural_key) FILTER (current_siblings = 0) AS keys_without_current,
       count(DISTINCT natural_key) FILTER (current_siblings > 1) AS keys_with_several_current,
       count(*) FILTER (eff_end_ts < next_start) AS gap_count,
       count(*) FILTER (eff_end_ts > next_start) AS overlap_count
FROM (VALUES ('student'), ('company')) AS dimensions(dimension)
LEFT JOIN versions USING (dimension)
GROUP BY dimension
