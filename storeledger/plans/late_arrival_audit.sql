-- Lateness of accepted order exports per store.
, late_orders AS (
  SELECT store, CAST(CAST(timezone('UTC', arrived_at) AS DATE) - report_date AS INTEGER) AS late_days
  FROM files WHERE accepted AND kind = 'order'
)
SELECT store, count(*) AS files, count(*) FILTER (WHERE late_days > 2) AS late_files,
       CAST(max(late_days) AS INTEGER) AS max_late_days, avg(late_days) AS mean_late_days
FROM late_orders GROUP BY store
