-- Each reward campaign's cost, units and profit, next to the seven days before it without a reward.
, span AS (SELECT min(report_date) AS first_day, max(report_date) AS last_day FROM store_report),
product_days AS (
  SELECT product_id, CAST(first_day + CAST(n AS INTEGER) AS DATE) AS day
  FROM (SELECT DISTINCT product_id FROM store_report), span, range(0, 5000) t(n) WHERE first_day + CAST(n AS INTEGER) <= last_day
),
valued AS (
  SELECT d.product_id, d.day, coalesce(min_by(r.value, r.seq), 0) > 0 AS rewarded
  FROM product_days d LEFT JOIN rules r ON r.rule_file = 'rewards' AND r.product_id = d.product_id AND d.day BETWEEN r.start_date AND r.end_date
  GROUP BY d.product_id, d.day
),
sold AS (
  SELECT product_id, report_date AS day, sum(CAST(quantity - refund_quantity AS DECIMAL(38, 6))) AS units,
         sum(CAST(net_profit AS DECIMAL(38, 6))) AS profit, sum(reward) AS reward, sum(CAST(seed_cost AS DECIMAL(38, 6))) AS seed_cost
  FROM store_report GROUP BY product_id, report_date
),
days AS (
  SELECT v.*, coalesce(units, 0) AS units, coalesce(profit, 0) AS profit, coalesce(reward, 0) AS reward, coalesce(seed_cost, 0) AS seed_cost,
         row_number() OVER (PARTITION BY v.product_id, rewarded ORDER BY v.day) AS place
  FROM valued v LEFT JOIN sold s ON s.product_id = v.product_id AND s.day = v.day
),
runs AS (
  SELECT product_id, min(day) AS start_date, max(day) AS end_date, count(*) AS days, CAST(sum(reward) AS BIGINT) AS reward,
         CAST(sum(seed_cost) AS DOUBLE) AS seed_cost, CAST(sum(units) AS DOUBLE) / count(*) AS units_per_day, CAST(sum(profit) AS DOUBLE) / count(*) AS profit_per_day
  FROM days WHERE rewarded GROUP BY product_id, day - CAST(place AS INTEGER)
),
free AS (
  SELECT r.product_id, r.start_date, d.units, d.profit, row_number() OVER (PARTITION BY r.product_id, r.start_date ORDER BY d.day DESC) AS back
  FROM runs r JOIN days d ON d.product_id = r.product_id AND d.day < r.start_date AND NOT d.rewarded
),
base AS (
  SELECT product_id, start_date, CAST(sum(units) AS DOUBLE) / 7 AS base_units_per_day, CAST(sum(profit) AS DOUBLE) / 7 AS base_profit_per_day
  FROM free WHERE back <= 7 GROUP BY product_id, start_date HAVING count(*) = 7
)
SELECT r.*, base_units_per_day, base_profit_per_day
FROM runs r LEFT JOIN base b ON b.product_id = r.product_id AND b.start_date = r.start_date
