-- Pairs of products that share an order.
, items AS (
  SELECT DISTINCT store, order_no, product_id FROM current_lines_r
  WHERE regexp_replace(order_no, '\s+', '', 'g') <> '' AND product_id <> ''
), held AS (SELECT product_id, count(*) AS n FROM items GROUP BY 1)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders,
       any_value(ha.n) AS orders_a, any_value(hb.n) AS orders_b,
       count(*)::DOUBLE * (SELECT count(*) FROM (SELECT DISTINCT store, order_no FROM items))
         / (any_value(ha.n)::DOUBLE * any_value(hb.n)) AS lift
FROM items a JOIN items b ON a.store = b.store AND a.order_no = b.order_no AND a.product_id < b.product_id
JOIN held ha ON ha.product_id = a.product_id JOIN held hb ON hb.product_id = b.product_id
GROUP BY 1, 2
