SELECT file_name, row_number, offer_id, offer_line_id, invalid_ctc, invalid_status, invalid_date_order,
       if(invalid_date_order, days_early, NULL)::INTEGER AS days_early
FROM checked_offers
WHERE invalid_ctc OR invalid_status OR invalid_date_order
