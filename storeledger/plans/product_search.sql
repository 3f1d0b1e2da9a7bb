-- Representative products whose name contains each edit's search text, ignoring case.
, ps_reps AS (SELECT DISTINCT product_id, product_name FROM catalog_conformed WHERE is_rep)
SELECT e.edit_id, r.product_id, r.product_name
FROM rule_edits e JOIN ps_reps r
  ON e.search_text = '' OR (r.product_name IS NOT NULL AND strpos(lower(r.product_name), lower(e.search_text)) > 0)
