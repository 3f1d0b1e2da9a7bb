-- Orders per basket size for each store.
, bs AS (
  SELECT p.store, l.file_id, l.order_no, count(*) AS lines_per_order
  FROM order_lines l JOIN pairing p ON p.order_file_id = l.file_id
  WHERE l.order_no IS NOT NULL GROUP BY p.store, l.file_id, l.order_no
)
SELECT store, lines_per_order, count(*) AS orders FROM bs GROUP BY store, lines_per_order
