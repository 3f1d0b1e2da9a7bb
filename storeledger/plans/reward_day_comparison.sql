-- Mean daily units on reward days against other days.
, rdc AS (
  SELECT product_id, report_date, CAST(sum(CAST(quantity AS DECIMAL(38, 6))) AS DOUBLE) AS units, bool_or(reward > 0) AS reward_day
  FROM store_report GROUP BY product_id, report_date
)
SELECT product_id, count(*) FILTER (WHERE reward_day) AS reward_days, count(*) FILTER (WHERE NOT reward_day) AS other_days,
       CAST(sum(CAST(units AS DECIMAL(38, 6))) FILTER (WHERE reward_day) AS DOUBLE) / count(*) FILTER (WHERE reward_day) AS units_reward_days,
       CAST(sum(CAST(units AS DECIMAL(38, 6))) FILTER (WHERE NOT reward_day) AS DOUBLE) / count(*) FILTER (WHERE NOT reward_day) AS units_other_days
FROM rdc GROUP BY product_id
HAVING count(*) FILTER (WHERE reward_day) > 0 AND count(*) FILTER (WHERE NOT reward_day) > 0
