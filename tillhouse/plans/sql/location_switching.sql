WITH visits AS (
    SELECT customer_id, restaurant_id,
           lag(restaurant_id) OVER (PARTITION BY customer_id ORDER BY order_ts, restaurant_id) AS origin
    FROM order_history
    WHERE customer_id IS NOT NULL AND restaurant_id IS NOT NULL AND order_ts IS NOT NULL),
sizes AS (SELECT restaurant_id, count(DISTINCT customer_id) AS customers FROM visits GROUP BY ALL),
pairs AS (
    SELECT least(origin, restaurant_id) AS restaurant_a, greatest(origin, restaurant_id) AS restaurant_b,
           count(*) AS switches, count(DISTINCT customer_id) AS switchers
    FROM visits WHERE origin <> restaurant_id GROUP BY ALL)
SELECT pairs.*, a.customers AS customers_a, b.customers AS customers_b
FROM pairs JOIN sizes AS a ON a.restaurant_id = restaurant_a
JOIN sizes AS b ON b.restaurant_id = restaurant_b
