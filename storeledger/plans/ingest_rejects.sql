-- Accepted order exports that cannot be ingested.
SELECT file_id, store, report_date, reject_reason AS reason FROM files WHERE reject_reason IS NOT NULL
