-- Every day from the first customer order to the last, and how far it lies before the last.
-- uses: customer_orders
SELECT today - days_ago::INTEGER AS day, days_ago
FROM (SELECT max(order_date) AS today, unnest(range(max(order_date) - min(order_date) + 1)) AS days_ago
      FROM customer_orders)
