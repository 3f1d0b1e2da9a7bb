-- Defaulted and non-positive quantities per batch.
, qd AS (
  SELECT u.store, u.report_date, u.qty_header,
         CASE WHEN regexp_full_match(u.qty_stripped, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(u.qty_stripped AS DOUBLE) END AS parsed
  FROM usable_lines u JOIN pairing p ON p.order_file_id = u.file_id
)
SELECT store, report_date, count(*) AS lines, CAST(max(CASE WHEN qty_header IS NULL THEN 1 ELSE 0 END) AS INTEGER) AS no_qty_header,
       count(*) FILTER (WHERE parsed IS NULL) AS defaulted, count(*) FILTER (WHERE parsed <= 0) AS non_positive
FROM qd GROUP BY store, report_date
