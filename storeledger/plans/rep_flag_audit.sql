-- Products without exactly one representative row.
SELECT product_id, count(*) AS rows, count(*) FILTER (WHERE is_rep) AS flagged_rows
FROM catalog_conformed GROUP BY product_id HAVING count(*) FILTER (WHERE is_rep) <> 1
