-- Batches priced by the product-level fallback.
SELECT store, report_date, rows, alt_matched AS priced_rows FROM decisions WHERE fallback_used
