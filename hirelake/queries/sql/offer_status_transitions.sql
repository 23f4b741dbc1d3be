WITH moves AS (
    SELECT *, lag(offer_status, 1, 'START') OVER timeline AS from_status
    FROM judged_offers
    WHERE fault IS NULL AND updated_at IS NOT NULL
    WINDOW timeline AS (PARTITION BY offer_id, offer_line_id ORDER BY updated_at, load_ts, file_name, row_number)
    QUALIFY from_status <> offer_status
), timed AS (
    SELECT *, (epoch(updated_at) - epoch(lag(updated_at) OVER timeline)) / 86400 AS days
    FROM moves
    WINDOW timeline AS (PARTITION BY offer_id, offer_line_id ORDER BY updated_at, load_ts, file_name, row_number)
)
SELECT from_status, offer_status AS to_status, count(*) AS transitions,
       count(DISTINCT (offer_id, offer_line_id)) AS offer_lines, avg(days) AS avg_days
FROM timed
GROUP BY ALL
