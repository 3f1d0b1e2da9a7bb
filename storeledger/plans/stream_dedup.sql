-- Accepted arrivals repeating content an earlier arrival of the same store-day and kind delivered.
, dd_first AS (
  SELECT store, report_date, kind, content_sha256,
         first(file_id ORDER BY arrived_at, file_id) AS first_file_id
  FROM files WHERE accepted GROUP BY store, report_date, kind, content_sha256
)
SELECT f.file_id, f.store, f.report_date, f.kind, d.first_file_id
FROM files f JOIN dd_first d ON d.store = f.store AND d.report_date = f.report_date AND d.kind = f.kind
  AND d.content_sha256 = f.content_sha256
WHERE f.accepted AND f.file_id <> d.first_file_id
