-- Lines per claim status per ready batch.
SELECT store, report_date, claim_status, first(is_refund) AS is_refund, count(*) AS lines
FROM current_lines_r WHERE claim_status IS NOT NULL GROUP BY store, report_date, claim_status
