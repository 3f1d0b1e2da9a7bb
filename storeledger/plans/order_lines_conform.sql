-- Typed order lines of every usable order export.
SELECT file_id, store, report_date, product_id, product_name, option, quantity, claim_status, is_refund,
       refund_quantity, order_line_id
FROM usable_lines_r
