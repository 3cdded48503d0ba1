-- Every restaurant's sales on each day from its first order to its last.
-- uses: exact_orders
SELECT days.restaurant_id, sales_date, count(order_date) AS orders,
       coalesce(sum(revenue), 0) AS revenue
FROM (SELECT restaurant_id,
             unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE
                 AS sales_date
      FROM order_history WHERE restaurant_id IS NOT NULL GROUP BY restaurant_id) AS days
LEFT JOIN exact_orders AS o ON o.restaurant_id = days.restaurant_id AND order_date = sales_date
GROUP BY ALL
