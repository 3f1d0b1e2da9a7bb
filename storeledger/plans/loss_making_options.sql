-- Options that lost money in a month for a store.
SELECT * FROM (
  SELECT CAST(date_trunc('month', report_date) AS DATE) AS month, store, product_id, option, CAST(sum(CAST(net_profit AS DECIMAL(38, 6))) AS DOUBLE) AS net_profit, CAST(sum(CAST(revenue AS DECIMAL(38, 6))) AS DOUBLE) AS revenue, CAST(sum(CAST(net_revenue AS DECIMAL(38, 6))) AS DOUBLE) AS net_revenue,
         CAST(sum(reward) AS BIGINT) AS reward, CAST(sum(CAST(seed_cost AS DECIMAL(38, 6))) AS DOUBLE) AS seed_cost
  FROM store_report GROUP BY CAST(date_trunc('month', report_date) AS DATE), store, product_id, option)
WHERE net_profit < 0
