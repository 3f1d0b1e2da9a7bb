-- Refund rate per product over all reported store-days.
, rr AS (
  SELECT product_id, count(DISTINCT store) AS stores, CAST(sum(CAST(quantity AS DECIMAL(38, 6))) AS DOUBLE) AS quantity, CAST(sum(CAST(refund_quantity AS DECIMAL(38, 6))) AS DOUBLE) AS refund_quantity,
         CAST(sum(order_count) AS BIGINT) AS order_count, CAST(sum(refund_count) AS BIGINT) AS refund_count
  FROM store_report GROUP BY product_id
)
SELECT product_id, stores, quantity, refund_quantity,
       CASE WHEN quantity = 0 THEN 0.0 ELSE refund_quantity / quantity END AS refund_rate, order_count, refund_count
FROM rr
