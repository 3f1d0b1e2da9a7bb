-- The manifest the stream writes: one row per arrival.
SELECT file_id, path, arrived_at, store, report_date, kind, reason IS NULL AS accepted, reason
FROM arrivals
