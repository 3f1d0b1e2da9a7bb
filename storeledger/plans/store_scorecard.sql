-- Monthly profit scorecard per store.
, sc AS (
  SELECT store, CAST(date_trunc('month', report_date) AS DATE) AS month, count(DISTINCT report_date) AS days,
         CAST(sum(CAST(quantity AS DECIMAL(38, 6))) AS DOUBLE) AS quantity, CAST(sum(CAST(refund_quantity AS DECIMAL(38, 6))) AS DOUBLE) AS refund_quantity, CAST(sum(CAST(revenue AS DECIMAL(38, 6))) AS DOUBLE) AS revenue, CAST(sum(CAST(net_revenue AS DECIMAL(38, 6))) AS DOUBLE) AS net_revenue, CAST(sum(CAST(sales_margin AS DECIMAL(38, 6))) AS DOUBLE) AS sales_margin,
         CAST(sum(reward) AS BIGINT) AS reward, CAST(sum(CAST(seed_cost AS DECIMAL(38, 6))) AS DOUBLE) AS seed_cost, CAST(sum(CAST(net_profit AS DECIMAL(38, 6))) AS DOUBLE) AS net_profit
  FROM store_report GROUP BY store, CAST(date_trunc('month', report_date) AS DATE)
)
SELECT *, CASE WHEN quantity = 0 THEN 0.0 ELSE refund_quantity / quantity END AS refund_rate,
       CASE WHEN revenue = 0 THEN 0.0 ELSE net_profit / revenue END AS profit_share
FROM sc
