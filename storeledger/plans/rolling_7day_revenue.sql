-- Trailing seven-day revenue per product across stores.
, rd AS (
  SELECT product_id, report_date, sum(CAST(revenue AS DECIMAL(38, 6))) AS day_dec
  FROM store_report GROUP BY product_id, report_date
)
SELECT product_id, report_date, CAST(day_dec AS DOUBLE) AS day_revenue,
       CAST(sum(day_dec) OVER (PARTITION BY product_id ORDER BY report_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS DOUBLE) AS revenue_7d
FROM rd
