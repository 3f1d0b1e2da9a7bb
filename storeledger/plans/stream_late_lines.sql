-- Order lines that landed after their store-day was reported, per arrival day.
, walk AS (
  SELECT u.file_id, u.store, u.report_date, u.arrived_at, p.ready_at,
         CAST(timezone('UTC', u.arrived_at) AS DATE) AS arrived_on,
         coalesce(u.content_sha256 <> lag(u.content_sha256) OVER (PARTITION BY u.store, u.report_date ORDER BY u.arrived_at, u.file_id), false) AS redo
  FROM usable_files u JOIN pairing p ON p.store = u.store AND p.report_date = u.report_date
), late AS (
  SELECT w.*, (SELECT count(*) FROM order_lines l WHERE l.file_id = w.file_id) AS lines FROM walk w WHERE arrived_at > ready_at
)
SELECT arrived_on, count(*) AS files, sum(lines)::BIGINT AS lines,
       count(*) FILTER (redo) AS restating_files, coalesce(sum(lines) FILTER (redo), 0)::BIGINT AS restating_lines,
       count(DISTINCT store || '/' || report_date) FILTER (redo) AS store_days,
       count(DISTINCT report_date) FILTER (redo) AS report_dates
FROM late GROUP BY arrived_on
