-- Store-days with accepted arrivals that are not ready.
, up_days AS (
  SELECT store, report_date,
         count(*) FILTER (WHERE accepted AND kind = 'order' AND reject_reason IS NULL) AS usable_orders,
         count(*) FILTER (WHERE kind = 'order') AS orders,
         min(arrived_at) AS first_arrival
  FROM files WHERE accepted GROUP BY store, report_date
)
SELECT d.store, d.report_date,
       CASE WHEN usable_orders > 0 THEN 'performance' WHEN orders > 0 THEN 'usable_order' ELSE 'order' END AS missing,
       d.first_arrival
FROM up_days d
WHERE NOT EXISTS (SELECT 1 FROM pairing p WHERE p.store = d.store AND p.report_date = d.report_date)
