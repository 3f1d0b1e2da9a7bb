-- Per date, every store's report rows consolidated; stores stay apart.
SELECT report_date AS report_date, store, product_id, product_name, option,
       CAST(sum(CAST(quantity AS DECIMAL(38, 6))) AS DOUBLE) AS quantity,
       CAST(sum(CAST(refund_quantity AS DECIMAL(38, 6))) AS DOUBLE) AS refund_quantity,
       CAST(sum(seed_count) AS BIGINT) AS seed_count,
       CAST(sum(CAST(gross_amount AS DECIMAL(38, 6))) AS DOUBLE) AS gross_amount,
       CAST(sum(CAST(refund_amount AS DECIMAL(38, 6))) AS DOUBLE) AS refund_amount,
       CAST(sum(CAST(unit_price AS DECIMAL(38, 6))) AS DOUBLE) / count(*) AS unit_price,
       round_even((CAST(sum(CAST(margin_pct AS DECIMAL(38, 6))) AS DOUBLE) / count(*)) * 10, 0) / 10 + 0.0 AS margin_pct,
       round_even((CAST(sum(CAST(ad_pct AS DECIMAL(38, 6))) AS DOUBLE) / count(*)) * 10, 0) / 10 + 0.0 AS ad_pct,
       round_even((CAST(sum(CAST(profit_pct AS DECIMAL(38, 6))) AS DOUBLE) / count(*)) * 10, 0) / 10 + 0.0 AS profit_pct,
       CAST(sum(CAST(seed_amount AS DECIMAL(38, 6))) AS DOUBLE) AS seed_amount,
       CAST(sum(CAST(seed_cost AS DECIMAL(38, 6))) AS DOUBLE) AS seed_cost,
       CAST(sum(CAST(net_revenue AS DECIMAL(38, 6))) AS DOUBLE) AS net_revenue,
       CAST(sum(CAST(revenue AS DECIMAL(38, 6))) AS DOUBLE) AS revenue,
       CAST(sum(CAST(sales_margin AS DECIMAL(38, 6))) AS DOUBLE) AS sales_margin,
       CAST(sum(CAST(net_profit AS DECIMAL(38, 6))) AS DOUBLE) AS net_profit,
       CAST(sum(reward) AS BIGINT) AS reward
FROM store_report
GROUP BY report_date, store, product_id, product_name, option
