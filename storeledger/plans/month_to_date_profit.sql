-- Running month-to-date net profit per store and day.
, md AS (
  SELECT store, report_date, sum(CAST(net_profit AS DECIMAL(38, 6))) AS day_dec
  FROM store_report GROUP BY store, report_date
)
SELECT store, report_date, CAST(day_dec AS DOUBLE) AS day_net_profit,
       CAST(sum(day_dec) OVER (PARTITION BY store, CAST(date_trunc('month', report_date) AS DATE) ORDER BY report_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS mtd_net_profit
FROM md
