WITH bought AS (SELECT DISTINCT customer_id, product FROM customer_orders WHERE customer_id IS NOT NULL AND product IS NOT NULL),
n AS (SELECT COUNT(DISTINCT customer_id) AS n FROM bought),
held AS (SELECT product, COUNT(*) AS c FROM bought GROUP BY product),
pairs AS (
    SELECT a.product AS antecedent, b.product AS consequent, COUNT(*) AS pair_customers
    FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product <> b.product GROUP BY 1, 2
)
SELECT antecedent, consequent, pair_customers, pair_customers / n AS support, pair_customers / a.c AS confidence,
       pair_customers / a.c / (b.c / n) AS lift
FROM pairs, n, held a, held b
WHERE a.product = antecedent AND b.product = consequent AND 100 * pair_customers >= n
