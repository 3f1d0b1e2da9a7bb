-- Weekly net profit per store next to the week before.
, wk_rows AS (
  SELECT CAST(date_trunc('week', report_date) AS DATE) AS week_start, store,
         CAST(sum(CAST(net_profit AS DECIMAL(38, 6))) AS DOUBLE) AS net_profit
  FROM store_report GROUP BY 1, store, product_id, product_name, option
),
wk AS (
  SELECT store, week_start, CAST(sum(CAST(net_profit AS DECIMAL(38, 6))) AS DOUBLE) AS net_profit
  FROM wk_rows GROUP BY store, week_start
)
SELECT w.store, w.week_start, w.net_profit, p.net_profit AS prev_net_profit, w.net_profit - p.net_profit AS change
FROM wk w LEFT JOIN wk p ON p.store = w.store AND p.week_start = w.week_start - 7
