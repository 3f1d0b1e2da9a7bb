-- The ten most profitable products of each month.
, tp AS (
  SELECT CAST(date_trunc('month', report_date) AS DATE) AS month, product_id, CAST(sum(CAST(net_profit AS DECIMAL(38, 6))) AS DOUBLE) AS net_profit, CAST(sum(CAST(revenue AS DECIMAL(38, 6))) AS DOUBLE) AS revenue
  FROM store_report GROUP BY CAST(date_trunc('month', report_date) AS DATE), product_id
)
SELECT month, CAST(rank AS INTEGER) AS rank, product_id, net_profit, revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY net_profit DESC, product_id) AS rank FROM tp)
WHERE rank <= 10
