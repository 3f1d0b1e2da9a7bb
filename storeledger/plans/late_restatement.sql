-- Late corrected order exports that replace a reported store-day.
, lr_walk AS (
  SELECT file_id, store, report_date, arrived_at, content_sha256,
         lag(file_id) OVER (PARTITION BY store, report_date ORDER BY arrived_at, file_id) AS replaced_file_id,
         lag(content_sha256) OVER (PARTITION BY store, report_date ORDER BY arrived_at, file_id) AS previous_sha256
  FROM usable_files
)
SELECT w.file_id, w.store, w.report_date, w.replaced_file_id, w.arrived_at,
       CAST(CAST(timezone('UTC', w.arrived_at) AS DATE) - w.report_date AS INTEGER) AS late_days
FROM lr_walk w JOIN pairing p ON p.store = w.store AND p.report_date = w.report_date
WHERE w.arrived_at > p.ready_at AND w.replaced_file_id IS NOT NULL AND w.content_sha256 <> w.previous_sha256
