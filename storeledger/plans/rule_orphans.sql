-- Valid rules naming no catalogued product.
SELECT rule_file, seq, product_id, start_date, end_date, value FROM rules r
WHERE NOT EXISTS (SELECT 1 FROM catalog c WHERE c.product_id = r.product_id)
