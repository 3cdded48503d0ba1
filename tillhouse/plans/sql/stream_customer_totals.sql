-- uses: customer_orders
SELECT customer_id, count(*) AS orders_to_date, round(sum(revenue), 2)::DOUBLE AS ltv_to_date,
       ltv_to_date / orders_to_date AS aov_to_date,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       first(restaurant_id ORDER BY order_date DESC, restaurant_id NULLS LAST) AS last_restaurant_id,
       coalesce(bool_or(is_loyalty_member), false) AS is_loyalty_member
FROM customer_orders GROUP BY customer_id
