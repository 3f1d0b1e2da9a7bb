-- Every raw option text with its canonical option and cell count.
, ona_cells AS (
  SELECT 'orders' AS source, option_info AS raw FROM order_lines
  UNION ALL SELECT 'catalog', option_info FROM catalog_rows
),
ona AS (SELECT source, raw, count(*) AS rows, regexp_replace(raw, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS st FROM ona_cells GROUP BY source, raw)
SELECT source, raw AS raw_option,
       CASE WHEN st IS NULL OR lower(st) IN ('', '단일', '기본옵션', '선택안함', '없음', 'null', 'none') THEN '' ELSE st END AS option,
       rows
FROM ona
