-- Batches a run resumed after 2025-09-15 00:00 UTC must compute: new and restated ones.
, ic_old_orders AS (
  SELECT store, report_date, first(file_id ORDER BY arrived_at DESC, file_id DESC) AS order_file_id
  FROM usable_files WHERE arrived_at <= TIMESTAMPTZ '2025-09-15 00:00:00+00' GROUP BY store, report_date
),
ic_old AS (
  SELECT o.store, o.report_date, o.order_file_id FROM ic_old_orders o
  JOIN (SELECT DISTINCT store, report_date FROM files
        WHERE accepted AND kind = 'performance' AND arrived_at <= TIMESTAMPTZ '2025-09-15 00:00:00+00') p
    ON p.store = o.store AND p.report_date = o.report_date
)
SELECT p.store, p.report_date, 'new' AS reason, p.order_file_id FROM pairing p
WHERE p.ready_at > TIMESTAMPTZ '2025-09-15 00:00:00+00'
UNION ALL
SELECT p.store, p.report_date, 'restated' AS reason, p.order_file_id FROM pairing p
JOIN ic_old o ON o.store = p.store AND o.report_date = p.report_date
JOIN files f1 ON f1.file_id = p.order_file_id
JOIN files f0 ON f0.file_id = o.order_file_id
WHERE p.ready_at <= TIMESTAMPTZ '2025-09-15 00:00:00+00' AND f1.content_sha256 <> f0.content_sha256
