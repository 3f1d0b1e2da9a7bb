-- Lines and units by weekday and hour of payment.
, hp AS (
  SELECT CASE WHEN regexp_full_match(paid_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(paid_at, '%Y-%m-%d %H:%M:%S') END AS paid, quantity
  FROM current_lines_r
)
SELECT CAST(isodow(paid) AS INTEGER) AS weekday, CAST(hour(paid) AS INTEGER) AS hour, count(*) AS lines,
       CAST(sum(CAST(quantity AS DECIMAL(38, 6))) AS DOUBLE) AS units
FROM hp WHERE paid IS NOT NULL GROUP BY 1, 2
