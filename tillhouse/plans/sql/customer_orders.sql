-- The orders with a customer and a date; `today` is the latest of these dates.
-- uses: exact_orders
SELECT * EXCLUDE (dt), max(order_date) OVER () AS today
FROM exact_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
