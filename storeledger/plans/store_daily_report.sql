-- The store report: one row per ready batch and (product_id, product_name, option).
SELECT store, report_date, product_id, product_name, option, quantity, refund_quantity, seed_count,
       gross_amount, refund_amount, unit_price, margin_pct, ad_pct, profit_pct, seed_amount, seed_cost,
       seed_unit_price, seed_unit_cost, net_revenue, revenue, sales_margin, net_profit, reward,
       order_count, refund_count
FROM store_report
