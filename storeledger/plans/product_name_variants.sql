-- Products shown under several names within one batch.
, nv_named AS (SELECT DISTINCT store, report_date, product_id, product_name FROM current_lines_r WHERE product_name IS NOT NULL),
nv_split AS (
  SELECT product_id, count(*) AS batches_split FROM (
    SELECT store, report_date, product_id FROM nv_named GROUP BY store, report_date, product_id HAVING count(*) >= 2)
  GROUP BY product_id
)
SELECT s.product_id, (SELECT count(DISTINCT product_name) FROM nv_named n WHERE n.product_id = s.product_id) AS names,
       s.batches_split
FROM nv_split s
