-- uses: customer_orders
SELECT customer_id, max(order_date) + 45 AS alert_date, min(order_date) AS spell_start,
       max(order_date) AS last_order_date, count(*) AS orders,
       round(sum(revenue), 2)::DOUBLE AS revenue_net
FROM (SELECT *, count(*) FILTER (gap > 45) OVER (PARTITION BY customer_id ORDER BY order_date) AS spell
      FROM (SELECT *,
                   order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
            FROM customer_orders))
GROUP BY customer_id, spell HAVING alert_date <= max(today)
