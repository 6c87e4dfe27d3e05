SELECT
    CAST((SELECT COUNT(*) FROM customer_master) AS BIGINT) AS customers_count,
    CAST((SELECT COUNT(*) FROM customer_orders) AS BIGINT) AS orders_count,
    CAST((SELECT COUNT(*) FROM customer_orders o JOIN customer_master c ON o.customer_id = c.customer_id) AS BIGINT) AS inner_join_rows,
    CAST((SELECT COUNT(*) FROM customer_orders o LEFT JOIN customer_master c ON o.customer_id = c.customer_id) AS BIGINT) AS left_join_rows,
    CAST((SELECT COUNT(*) FROM customer_orders o
          WHERE NOT EXISTS (SELECT 1 FROM customer_master c WHERE c.customer_id = o.customer_id)) AS BIGINT) AS orphan_order_count
