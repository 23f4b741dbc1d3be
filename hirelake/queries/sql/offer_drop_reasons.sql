SELECT batch_id, coalesce(fault, if(place = 1, 'kept', 'superseded')) AS outcome, count(*) AS row_count
FROM (SELECT *, row_number() OVER (
                    PARTITION BY fault, offer_id, offer_line_id
                    ORDER BY updated_at DESC NULLS FIRST, load_ts DESC, file_name DESC, row_number DESC) AS place
      FROM judged_offers)
GROUP BY ALL
