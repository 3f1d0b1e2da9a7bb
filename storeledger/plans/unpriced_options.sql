-- Sold options that stay unpriced.
SELECT product_id, option, count(DISTINCT (store, report_date)) AS batches, count(DISTINCT store) AS stores,
       sum(quantity) AS units, min(report_date) AS first_date, max(report_date) AS last_date,
       EXISTS (SELECT 1 FROM catalog c WHERE c.product_id = s.product_id) AS in_catalog
FROM store_report s WHERE NOT priced GROUP BY product_id, option
