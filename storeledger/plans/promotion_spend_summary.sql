-- Monthly promotion spend per product against its net revenue.
, ps AS (
  SELECT CAST(date_trunc('month', report_date) AS DATE) AS month, product_id, CAST(sum(reward) AS BIGINT) AS reward, CAST(sum(CAST(seed_cost AS DECIMAL(38, 6))) AS DOUBLE) AS seed_cost, CAST(sum(CAST(seed_amount AS DECIMAL(38, 6))) AS DOUBLE) AS seed_amount,
         CAST(sum(CAST(net_revenue AS DECIMAL(38, 6))) AS DOUBLE) AS net_revenue, CAST(sum(CAST(net_profit AS DECIMAL(38, 6))) AS DOUBLE) AS net_profit
  FROM store_report GROUP BY CAST(date_trunc('month', report_date) AS DATE), product_id
)
SELECT *, round_even(((CASE WHEN net_revenue = 0 THEN 0.0 ELSE (reward + seed_cost) / net_revenue END) * 100) * 10, 0) / 10 + 0.0 AS ad_pct
FROM ps
