SELECT order_id, CAST(COUNT(*) AS BIGINT) AS copies FROM customer_orders
GROUP BY order_id HAVING COUNT(*) >= 2 ORDER BY order_id
