-- uses: customer_orders
SELECT customer_id, row_number() OVER history AS order_no, order_id, order_date,
       lag(order_date) OVER history AS prev_order_date,
       (order_date - prev_order_date)::INTEGER AS gap_days
FROM customer_orders
WINDOW history AS (PARTITION BY customer_id ORDER BY order_date, order_id NULLS LAST)
