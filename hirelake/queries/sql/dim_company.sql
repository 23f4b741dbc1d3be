WITH seen AS (
    SELECT DISTINCT ON (company_id, taken) *, [industry, size_band, hiring_city, hiring_state, status] AS tracked
    FROM valid_companies
    JOIN (SELECT DISTINCT company_id, load_ts AS taken FROM stage_companies) USING (company_id)
    WHERE load_ts <= taken
    ORDER BY updated_at DESC NULLS FIRST, load_ts DESC, file_name DESC, row_number DESC
), opening AS (
    FROM seen QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY company_id ORDER BY taken)
)
SELECT md5(company_id || '||' || strftime(taken, '%Y-%m-%d %H:%M:%S.%f')) AS sk_company,
       * EXCLUDE (updated_at, load_ts, file_name, row_number, batch_id, taken, tracked),
       md5(array_to_string([coalesce(value, '') FOR value IN tracked], '||')) AS hash_diff,
       taken AS eff_start_ts,
       lead(taken, 1, TIMESTAMP '9999-12-31') OVER timeline AS eff_end_ts,
       lead(taken) OVER timeline IS NULL AS is_current
FROM opening
WINDOW timeline AS (PARTITION BY company_id ORDER BY taken)
