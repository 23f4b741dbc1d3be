SELECT batch_id, count(*) AS row_count, count_if(COLUMNS('^(invalid|orphan)_'))::BIGINT,
       count(*) FILTER (invalid_ctc OR invalid_status OR orphan_student OR orphan_college OR orphan_company
                        OR invalid_date_order) AS failing_rows,
       if(failing_rows = 0, 'SUCCESS', 'WARNING') AS status
FROM checked_offers
GROUP BY batch_id
