-- Every raw product ID text with its canonical ID and cell count.
, ida_cells AS (
  SELECT 'orders' AS source, product_no AS raw FROM order_lines
  UNION ALL SELECT 'orders', product_code FROM order_lines
  UNION ALL SELECT 'catalog', product_no FROM catalog_rows
),
ida AS (SELECT source, raw, count(*) AS rows, regexp_replace(raw, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS st FROM ida_cells GROUP BY source, raw)
SELECT source, raw AS raw_id, coalesce(CASE WHEN regexp_full_match(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(st, '^([+-]?[0-9]*\.[0-9]*?)0+$', '\1'), '^([+-]?[0-9]+)\.$', '\1'), '^([+-]?)\.$', '\10'), '^([+-]?)0+([0-9]+(\.[0-9]+)?)$', '\1\2'), '^([+-]?)\.([0-9]+)$', '\10.\2'), '^\+([0-9]+(\.[0-9]+)?)$', '\1'), '^-0$', '0'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)[eE][+-]?[0-9]+') AND TRY_CAST(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(st, '^([+-]?[0-9]*\.[0-9]*?)0+$', '\1'), '^([+-]?[0-9]+)\.$', '\1'), '^([+-]?)\.$', '\10'), '^([+-]?)0+([0-9]+(\.[0-9]+)?)$', '\1\2'), '^([+-]?)\.([0-9]+)$', '\10.\2'), '^\+([0-9]+(\.[0-9]+)?)$', '\1'), '^-0$', '0') AS DECIMAL(38, 18)) IS NOT NULL THEN regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(CAST(TRY_CAST(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(st, '^([+-]?[0-9]*\.[0-9]*?)0+$', '\1'), '^([+-]?[0-9]+)\.$', '\1'), '^([+-]?)\.$', '\10'), '^([+-]?)0+([0-9]+(\.[0-9]+)?)$', '\1\2'), '^([+-]?)\.([0-9]+)$', '\10.\2'), '^\+([0-9]+(\.[0-9]+)?)$', '\1'), '^-0$', '0') AS DECIMAL(38, 18)) AS VARCHAR), '^([+-]?[0-9]*\.[0-9]*?)0+$', '\1'), '^([+-]?[0-9]+)\.$', '\1'), '^([+-]?)\.$', '\10'), '^([+-]?)0+([0-9]+(\.[0-9]+)?)$', '\1\2'), '^([+-]?)\.([0-9]+)$', '\10.\2'), '^\+([0-9]+(\.[0-9]+)?)$', '\1'), '^-0$', '0') ELSE regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(st, '^([+-]?[0-9]*\.[0-9]*?)0+$', '\1'), '^([+-]?[0-9]+)\.$', '\1'), '^([+-]?)\.$', '\10'), '^([+-]?)0+([0-9]+(\.[0-9]+)?)$', '\1\2'), '^([+-]?)\.([0-9]+)$', '\10.\2'), '^\+([0-9]+(\.[0-9]+)?)$', '\1'), '^-0$', '0') END, '') AS product_id, rows FROM ida
