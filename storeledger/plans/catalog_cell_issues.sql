-- Catalog rows whose cells cannot be used as given.
, cci AS (
  SELECT c.row_no, c.product_id,
         list_filter([
           CASE WHEN s.id_stripped IS NULL OR s.id_stripped = '' THEN 'no_id' END,
           CASE WHEN s.price_stripped IS NULL OR NOT regexp_full_match(s.price_stripped, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'bad_price' END,
           CASE WHEN s.margin_stripped IS NULL OR NOT regexp_full_match(s.margin_stripped, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'bad_margin' END,
           CASE WHEN s.seed_stripped <> '' AND NOT regexp_full_match(s.seed_stripped, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'bad_seed_cost' END
         ], lambda x: x IS NOT NULL) AS issues
  FROM catalog_stripped s JOIN catalog_conformed c ON c.row_no = s.row_no
)
SELECT row_no, product_id, issues FROM cci WHERE len(issues) > 0
