-- Report rows with more arranged purchases than units kept.
SELECT store, report_date, product_id, product_name, option, seed_count, quantity - refund_quantity AS kept_units,
       seed_amount, net_revenue
FROM store_report WHERE seed_count > quantity - refund_quantity
