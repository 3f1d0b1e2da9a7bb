-- Catalog match counts per ready batch, with sample keys when nothing matched exactly.
, ma_ids AS (
  SELECT DISTINCT s.store, s.report_date, s.product_id FROM summary s
  JOIN decisions d ON d.store = s.store AND d.report_date = s.report_date WHERE d.exact_matched = 0
),
ma_order AS (
  SELECT store, report_date, list_sort(list(product_id)) AS order_sample FROM (
    SELECT *, row_number() OVER (PARTITION BY store, report_date ORDER BY product_id) AS rn FROM ma_ids)
  WHERE rn <= 5 GROUP BY store, report_date
),
ma_batches AS (
  SELECT p.store, p.report_date, coalesce(d.rows, 0) AS rows, coalesce(d.exact_matched, 0) AS exact_matched,
         coalesce(d.alt_matched, 0) AS alt_matched, coalesce(d.fallback_used, false) AS fallback_used
  FROM pairing p LEFT JOIN decisions d ON d.store = p.store AND d.report_date = p.report_date
),
ma_catalog AS (
  SELECT list_sort(list(product_id)) AS catalog_sample FROM (SELECT DISTINCT product_id FROM catalog ORDER BY product_id LIMIT 5)
)
SELECT d.store, d.report_date, d.rows, d.exact_matched, d.fallback_used,
       CASE WHEN d.fallback_used THEN d.alt_matched ELSE d.exact_matched END AS final_matched,
       CASE WHEN d.exact_matched = 0 THEN coalesce(o.order_sample, []) END AS order_sample,
       CASE WHEN d.exact_matched = 0 THEN c.catalog_sample END AS catalog_sample
FROM ma_batches d
LEFT JOIN ma_order o ON o.store = d.store AND o.report_date = d.report_date
CROSS JOIN ma_catalog c
