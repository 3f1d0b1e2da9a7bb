-- Reward and seed count in force per sold product and day; first matching entry wins.
SELECT k.product_id, k.report_date,
       coalesce(min_by(r.value, r.seq) FILTER (WHERE r.rule_file = 'rewards'), 0) AS reward,
       coalesce(min_by(r.value, r.seq) FILTER (WHERE r.rule_file = 'purchases'), 0) AS seed_count
FROM (SELECT DISTINCT product_id, report_date FROM current_lines_r) k
LEFT JOIN rules r ON r.product_id = k.product_id AND k.report_date BETWEEN r.start_date AND r.end_date
GROUP BY k.product_id, k.report_date
