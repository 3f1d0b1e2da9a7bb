-- Per batch, the product name x option matrix of sales_margin in long form, zero-filled.
, pivot_cells AS (
  SELECT store, report_date, product_name, option, CAST(sum(CAST(sales_margin AS DECIMAL(38, 6))) AS DOUBLE) AS v
  FROM store_report GROUP BY store, report_date, product_name, option
),
pivot_names AS (SELECT DISTINCT store, report_date, product_name FROM store_report),
pivot_options AS (SELECT DISTINCT store, report_date, option FROM store_report)
SELECT n.store, n.report_date, n.product_name, o.option, coalesce(c.v, 0.0) AS sales_margin
FROM pivot_names n
JOIN pivot_options o ON o.store = n.store AND o.report_date = n.report_date
LEFT JOIN pivot_cells c ON c.store = n.store AND c.report_date = n.report_date
  AND c.product_name IS NOT DISTINCT FROM n.product_name AND c.option = o.option
