-- Store-days with both exports landed.
SELECT store, report_date, order_file_id, ready_at, order_arrivals FROM pairing
