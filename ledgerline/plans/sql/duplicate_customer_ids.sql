WITH rc AS (SELECT customer_id, COUNT(*) AS n FROM customer_master GROUP BY customer_id HAVING COUNT(*) >= 2),
v AS (SELECT customer_id, COUNT(*) AS k FROM (SELECT DISTINCT customer_id, customer_name, segment, region FROM customer_master) GROUP BY customer_id)
SELECT rc.customer_id, CAST(rc.n AS BIGINT) AS row_count, CAST(v.k AS BIGINT) AS variant_count
FROM rc JOIN v ON rc.customer_id = v.customer_id ORDER BY rc.customer_id
