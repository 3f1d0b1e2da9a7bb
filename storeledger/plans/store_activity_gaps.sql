-- Days without an order export inside each store's active period.
, gap_days AS (SELECT DISTINCT store, report_date AS day FROM files WHERE accepted AND kind = 'order'),
gap_runs AS (
  SELECT store, day, lead(day) OVER (PARTITION BY store ORDER BY day) AS next_day FROM gap_days
)
SELECT store, CAST(g.d AS DATE) AS day, CAST(next_day - day - 1 AS INTEGER) AS gap_length
FROM gap_runs, LATERAL (SELECT unnest(generate_series(day + 1, next_day - 1, INTERVAL 1 DAY)) AS d) g
WHERE next_day - day > 1
