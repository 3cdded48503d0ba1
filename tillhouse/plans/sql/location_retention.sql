SELECT restaurant_id,
       count(*) FILTER (visit = 2) / count(*) FILTER (visit = 1) AS repeat_customer_rate,
       count(*) / (1 + (max(order_date) - min(order_date)) // 7) AS orders_per_week
FROM (SELECT *, row_number() OVER (PARTITION BY restaurant_id, customer_id) AS visit
      FROM order_history WHERE restaurant_id IS NOT NULL)
GROUP BY ALL
