SELECT DISTINCT ON (offer_id, offer_line_id)
       * EXCLUDE (is_joined, updated_at, load_ts, file_name, row_number, batch_id, fault),
       if(offer_status = 'JOINED' OR is_joined = 1, 1, 0) AS is_joined,
       if(offer_status IN ('ACCEPTED', 'JOINED'), 1, 0) AS is_accepted,
       updated_at, load_ts, batch_id
FROM judged_offers
WHERE fault IS NULL
ORDER BY updated_at DESC NULLS FIRST, load_ts DESC, file_name DESC, row_number DESC
