-- Paths that landed more than once.
SELECT path, count(*) AS arrivals, count(DISTINCT content_sha256) AS distinct_contents,
       min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival,
       first(file_id ORDER BY arrived_at DESC, file_id DESC) AS latest_file_id
FROM export_files GROUP BY path HAVING count(*) >= 2
