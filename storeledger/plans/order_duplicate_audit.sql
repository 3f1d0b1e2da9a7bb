-- Repeated lines and reused order-line numbers per ready batch.
, od_keys AS (
  SELECT store, report_date, count(*) AS lines, count(DISTINCT (product_id, product_name, option)) AS distinct_keys
  FROM current_lines_r GROUP BY store, report_date
),
od_whole AS (SELECT DISTINCT l.*, p.store AS b_store, p.report_date AS b_date FROM order_lines l JOIN pairing p ON p.order_file_id = l.file_id),
od_rows AS (SELECT b_store AS store, b_date AS report_date, count(*) AS distinct_rows FROM od_whole GROUP BY b_store, b_date),
od_reused AS (
  SELECT store, report_date, count(*) AS reused_line_ids FROM (
    SELECT b_store AS store, b_date AS report_date, order_line_no FROM od_whole WHERE order_line_no IS NOT NULL
    GROUP BY b_store, b_date, order_line_no HAVING count(*) >= 2)
  GROUP BY store, report_date
)
SELECT k.store, k.report_date, k.lines, k.lines - k.distinct_keys AS extra_lines, k.lines - r.distinct_rows AS repeated_rows,
       coalesce(u.reused_line_ids, 0)::BIGINT AS reused_line_ids
FROM od_keys k
LEFT JOIN od_rows r ON r.store = k.store AND r.report_date = k.report_date
LEFT JOIN od_reused u ON u.store = k.store AND u.report_date = k.report_date
