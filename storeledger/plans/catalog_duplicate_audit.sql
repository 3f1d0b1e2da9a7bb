-- Catalog keys held by several rows.
SELECT product_id, option, count(*) AS rows, count(*) - 1 AS extra_rows, min(row_no) AS kept_row_no,
       max(row_no) AS last_row_no, count(DISTINCT unit_price) AS distinct_prices
FROM catalog_conformed GROUP BY product_id, option HAVING count(*) >= 2
