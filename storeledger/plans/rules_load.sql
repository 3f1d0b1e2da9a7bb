-- Valid, typed promotion rules.
SELECT rule_file, seq, entry_id, product_id, start_date, end_date, value FROM rules
